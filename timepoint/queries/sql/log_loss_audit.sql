SELECT topic, "partition", first_missing, "offset" - 1 AS last_missing, "offset" - first_missing AS missing,
       kind, next_offset IS NULL OR "offset" - 1 >= next_offset AS unread
FROM (
    SELECT topic, "partition", "offset", next_offset,
           coalesce(lag("offset") OVER along + 1, next_offset) AS first_missing,
           if(row_number() OVER along = 1, 'expired', 'hole') AS kind
    FROM position_log
    LEFT JOIN (SELECT * FROM offset_ledger WHERE job_type = 'batch_job') USING (topic, "partition")
    WINDOW along AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
WHERE first_missing < "offset"
