-- uses: trackable
WITH RECURSIVE walk AS (
    SELECT agency, vehicle_id, event_no, 'first' AS reason, true AS accepted, NULL::DOUBLE AS distance_m,
           "timestamp" AS track_start, "timestamp" AS last_time, lat AS last_lat, lon AS last_lon
    FROM trackable WHERE event_no = 1
    UNION ALL
    SELECT agency, vehicle_id, event_no, why, taken, if(why IN ('dup', 'lease'), NULL, metres),
           if(why = 'lease', "timestamp", track_start),
           if(taken, "timestamp", last_time), if(taken, lat, last_lat), if(taken, lon, last_lon)
    FROM (
        SELECT p.*, track_start, last_time, last_lat, last_lon,
               2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
                   + cos(radians(last_lat)) * cos(radians(lat))
                   * pow(sin(radians(lon - last_lon) / 2), 2))))) AS metres,
               CASE WHEN "timestamp" = last_time THEN 'dup'
                    WHEN "timestamp" - track_start >= 300 THEN 'lease'
                    WHEN metres < 5 THEN 'still' WHEN metres > 1000 THEN 'jump' ELSE 'moved' END AS why,
               why IN ('lease', 'moved') AS taken
        FROM walk w
        JOIN trackable p
            ON p.agency = w.agency AND p.vehicle_id = w.vehicle_id AND p.event_no = w.event_no + 1
    )
)
SELECT topic, "partition", "offset", agency, vehicle_id, "timestamp", reason, accepted, track_start, distance_m
FROM trackable JOIN walk USING (agency, vehicle_id, event_no)
