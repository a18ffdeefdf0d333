-- uses: timetable_file_load
WITH newest AS (
    SELECT agency, trip_id, first(release_id ORDER BY published_at DESC, release_id DESC) AS release_id
    FROM timetable_file_load JOIN schedule_files USING (agency, release_id)
    WHERE usable AND file_name = 'stop_times.txt'
    GROUP BY agency, trip_id
), stored AS (
    SELECT agency, trip_id, stop_id, stop_sequence, min(nullif(trim(arrival_time, ' '), '')) AS text
    FROM stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    GROUP BY ALL
), merged AS (
    SELECT agency, trip_id, stop_id, stop_sequence, min(nullif(trim(arrival_time, ' '), '')) AS text
    FROM timetable_file_load JOIN newest USING (agency, trip_id, release_id)
    WHERE usable GROUP BY ALL
    UNION ALL
    SELECT * FROM stored ANTI JOIN newest USING (agency, trip_id)
)
SELECT agency, trip_id, stop_id, stop_sequence, s.text AS old_time, m.text AS new_time,
       CASE WHEN s.agency IS NULL THEN 'added' WHEN m.agency IS NULL THEN 'removed'
            WHEN s.text IS DISTINCT FROM m.text THEN 'retimed' ELSE 'same' END AS change,
       release_id
FROM stored s
FULL JOIN merged m USING (agency, trip_id, stop_id, stop_sequence)
LEFT JOIN newest USING (agency, trip_id)
