-- uses: pings
SELECT agency, logged // 300 * 300 AS window_start, count(*) AS messages,
       count(*) FILTER (
           vehicle_id IS NULL OR "timestamp" IS NULL OR lat IS NULL OR lon IS NULL) AS untrackable,
       count(*) FILTER (logged - "timestamp" > 300) AS stale,
       count(*) FILTER ("timestamp" - logged > 300) AS ahead,
       avg(logged - "timestamp") FILTER (abs(logged - "timestamp") <= 300) AS mean_lag
FROM (SELECT *, floor(epoch(logged_at))::BIGINT AS logged FROM pings)
GROUP BY ALL
