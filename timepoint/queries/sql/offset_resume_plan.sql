WITH saved AS (SELECT * FROM offset_ledger WHERE job_type = 'batch_job')
SELECT topic, "partition", if(topic IN (SELECT topic FROM saved), 'saved', 'earliest') AS mode,
       coalesce(next_offset, -2) AS start_offset, max("offset") + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR "offset" >= next_offset) AS pending
FROM position_log JOIN agencies USING (topic) LEFT JOIN saved USING (topic, "partition")
GROUP BY topic, "partition", next_offset
