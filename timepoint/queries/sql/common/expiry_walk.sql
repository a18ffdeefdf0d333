-- The expiring store's track after each ping in log order.
-- uses: trackable
SELECT agency, vehicle_id, log_no, true AS accepted, log_no AS opened_by,
       floor(epoch(logged_at))::BIGINT + 300 AS expires_at,
       "timestamp" AS last_time, lat AS last_lat, lon AS last_lon
FROM trackable WHERE log_no = 1
UNION ALL
SELECT agency, vehicle_id, log_no, taken, if(opens, log_no, opened_by), if(opens, clock + 300, expires_at),
       if(taken, "timestamp", last_time), if(taken, lat, last_lat), if(taken, lon, last_lon)
FROM (
    SELECT p.*, opened_by, expires_at, last_time, last_lat, last_lon,
           floor(epoch(logged_at))::BIGINT AS clock,
           clock >= expires_at OR "timestamp" - last_time > 60000 AS opens,
           2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
               + cos(radians(last_lat)) * cos(radians(lat))
               * pow(sin(radians(lon - last_lon) / 2), 2))))) AS metres,
           opens OR "timestamp" > last_time AND metres BETWEEN 5 AND 1000 AS taken
    FROM expiry_walk w
    JOIN trackable p ON p.agency = w.agency AND p.vehicle_id = w.vehicle_id AND p.log_no = w.log_no + 1
)
