SELECT agency, day, trip_id, stop_id, stop_sequence, "timestamp", arrival_time,
       CASE WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN coalesce(trim(arrival_time, ' '), '') = '' THEN 'untimed'
            WHEN NOT regexp_full_match(arrival_time, ' *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *') THEN 'bad_time'
            ELSE 'unexplained' END AS reason,
       count(*) OVER (PARTITION BY agency, day) AS day_nulls
FROM delay_archive
WHERE delay_seconds IS NULL
