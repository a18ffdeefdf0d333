-- The tracker's state after each ping in log order.
-- uses: trackable
SELECT agency, vehicle_id, log_no, true AS accepted, "timestamp" AS track_start,
       "timestamp" AS last_time, lat AS last_lat, lon AS last_lon
FROM trackable WHERE log_no = 1
UNION ALL
SELECT agency, vehicle_id, log_no, taken, if(expired, "timestamp", track_start),
       if(taken, "timestamp", last_time), if(taken, lat, last_lat), if(taken, lon, last_lon)
FROM (
    SELECT p.*, track_start, last_time, last_lat, last_lon,
           "timestamp" - track_start >= 300 AS expired,
           2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
               + cos(radians(last_lat)) * cos(radians(lat))
               * pow(sin(radians(lon - last_lon) / 2), 2))))) AS metres,
           "timestamp" > last_time AND (expired OR metres BETWEEN 5 AND 1000) AS taken
    FROM track_walk w
    JOIN trackable p ON p.agency = w.agency AND p.vehicle_id = w.vehicle_id AND p.log_no = w.log_no + 1
)
