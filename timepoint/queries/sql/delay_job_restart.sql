-- uses: candidate_facts
WITH ends AS (
    SELECT topic, "partition",
           max("offset") FILTER (logged_at < TIMESTAMPTZ '2024-03-10 14:00:00+00') AS first_end,
           max("offset") FILTER (logged_at < TIMESTAMPTZ '2024-03-11 02:00:00+00') AS second_end
    FROM position_log GROUP BY topic, "partition"
), stored AS (
    SELECT *, CASE WHEN "offset" <= first_end THEN 1 WHEN "offset" <= second_end THEN 2 ELSE 3 END AS run
    FROM candidate_facts JOIN ends USING (topic, "partition")
    LEFT JOIN (SELECT * FROM offset_ledger WHERE job_type = 'batch_job') USING (topic, "partition")
    WHERE next_offset IS NULL OR "offset" >= next_offset
)
SELECT agency, day, trip_id, stop_id, stop_sequence, min("timestamp") AS "timestamp",
       first(delay_seconds ORDER BY "timestamp", delay_seconds) AS delay_seconds,
       min(run) AS first_run, count(DISTINCT run)::INT AS runs
FROM stored
GROUP BY agency, day, trip_id, stop_id, stop_sequence
