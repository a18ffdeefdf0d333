-- uses: trackable
WITH RECURSIVE walk AS (
    SELECT agency, vehicle_id, log_no, true AS accepted, 0::BIGINT AS resets, "timestamp" AS track_start,
           "timestamp" AS last_time, lat AS last_lat, lon AS last_lon
    FROM trackable WHERE log_no = 1
    UNION ALL
    SELECT agency, vehicle_id, log_no, taken, resets + cleared::INT, if(cleared, "timestamp", track_start),
           if(taken, "timestamp", last_time), if(taken, lat, last_lat), if(taken, lon, last_lon)
    FROM (
        SELECT p.*, resets, track_start, last_time, last_lat, last_lon,
               "timestamp" - last_time > 60000 AS cleared,
               2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
                   + cos(radians(last_lat)) * cos(radians(lat))
                   * pow(sin(radians(lon - last_lon) / 2), 2))))) AS metres,
               "timestamp" > last_time AND (cleared OR metres BETWEEN 5 AND 1000) AS taken
        FROM walk w
        JOIN trackable p ON p.agency = w.agency AND p.vehicle_id = w.vehicle_id AND p.log_no = w.log_no + 1
    )
)
SELECT agency, vehicle_id, last_time AS "timestamp", last_lat AS lat, last_lon AS lon, track_start, resets
FROM walk
WHERE accepted
WINDOW vehicle AS (PARTITION BY agency, vehicle_id)
QUALIFY resets = max(resets) OVER vehicle AND last_time >= max(last_time) OVER vehicle - 300
