-- uses: archive_compaction, timetable_file_load
WITH released AS (
    SELECT *, trim(arrival_time, ' ') AS text,
           CASE WHEN regexp_full_match(text, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]')
                THEN try_cast(split_part(text, ':', 1) AS INT) % 24 * 3600
                   + try_cast(split_part(text, ':', 2) AS INT) * 60
                   + try_cast(split_part(text, ':', 3) AS INT) END AS seconds
    FROM timetable_file_load
    JOIN (SELECT agency, release_id, published_at FROM schedule_files WHERE file_name = 'stop_times.txt')
         USING (agency, release_id)
    WHERE usable
), judged AS (
    SELECT a.*, timezone, (
               SELECT arg_max(release_id, (published_at, release_id)) FROM released r
               WHERE r.agency = a.agency AND r.trip_id = a.trip_id AND epoch(published_at) <= a."timestamp"
           ) AS release_id
    FROM archive_compaction a JOIN agencies USING (agency)
), placed AS (
    SELECT *, [(to_timestamp("timestamp") AT TIME ZONE timezone)::DATE + to_seconds(shift * 86400 + seconds)
               FOR shift IN [-1, 0, 1]] AS walls
    FROM judged LEFT JOIN (
        SELECT agency, release_id, trip_id, stop_id, stop_sequence, min(seconds) AS seconds, true AS listed
        FROM released WHERE text <> '' GROUP BY ALL
    ) USING (agency, release_id, trip_id, stop_id, stop_sequence)
), measured AS (
    SELECT *, ["timestamp" - epoch(wall AT TIME ZONE timezone) + if(
                   to_timestamp(epoch(wall AT TIME ZONE timezone) - 3600) AT TIME ZONE timezone = wall,
                   3600, 0) FOR wall IN walls] AS delays
    FROM placed
)
SELECT agency, day, trip_id, stop_id, stop_sequence, "timestamp", release_id,
       CASE WHEN release_id IS NULL THEN 'kept' WHEN listed THEN 'restated' ELSE 'withdrawn' END AS action,
       delay_seconds AS old_delay,
       if(release_id IS NULL, arrival_time, strftime(walls[1], '%H:%M:%S')) AS arrival_time,
       if(release_id IS NULL, delay_seconds,
          list_filter(delays, lambda d: abs(d) = list_min([abs(e) FOR e IN delays]))[1]) AS delay_seconds
FROM measured
