SELECT agency, trip_id, stop_id, stop_sequence, text, coalesce(text = '', true) AS blank,
       CASE WHEN regexp_full_match(text, '[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]')
            THEN try_cast(split_part(text, ':', 1) AS INT) * 3600
               + try_cast(split_part(text, ':', 2) AS INT) * 60
               + try_cast(split_part(text, ':', 3) AS INT) END AS seconds
FROM (SELECT *, trim(arrival_time, ' ') AS text FROM stop_times)
