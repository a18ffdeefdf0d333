-- uses: offset_resume_plan
SELECT topic, job_type, "partition", coalesce(end_offset, l.next_offset) AS next_offset,
       CASE WHEN end_offset IS NULL THEN 'kept' WHEN l.next_offset IS NULL THEN 'inserted'
            ELSE 'updated' END AS action,
       if(end_offset IS NULL, l.updated_at, TIMESTAMPTZ '2024-03-11 14:00:00+00') AS updated_at
FROM offset_ledger l
FULL JOIN (SELECT *, 'batch_job' AS job_type FROM offset_resume_plan WHERE pending > 0)
    USING (topic, job_type, "partition")
