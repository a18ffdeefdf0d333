-- uses: reports
WITH neighbours AS (
    SELECT *, "timestamp" - lag("timestamp") OVER along AS seconds,
           lag(lat) OVER along AS last_lat, lag(lon) OVER along AS last_lon
    FROM reports WHERE located WINDOW along AS (PARTITION BY agency, vehicle_id ORDER BY "timestamp")
), steps AS (
    SELECT *, 2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
               + cos(radians(last_lat)) * cos(radians(lat))
               * pow(sin(radians(lon - last_lon) / 2), 2))))) AS metres,
           seconds <= 300 AND metres BETWEEN 5 AND 1000 AS counted
    FROM neighbours
)
SELECT agency, vehicle_id, local_time::DATE AS day, count(*) AS pings,
       sum(if(counted, metres, 0)) AS distance_m, sum(if(counted, seconds, 0))::BIGINT AS moving_seconds,
       distance_m / nullif(moving_seconds, 0) AS mean_speed
FROM steps
GROUP BY agency, vehicle_id, day
