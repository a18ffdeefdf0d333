-- uses: parsed_stop_times
WITH offending (agency, problem, item_id) AS (
    SELECT agency, 'repeated_trip', trip_id FROM trips
    UNION ALL SELECT agency, 'repeated_route', route_id FROM routes
    UNION ALL SELECT agency, 'repeated_stop', stop_id FROM stops
    UNION ALL SELECT agency, 'unknown_route', route_id FROM trips ANTI JOIN routes USING (agency, route_id)
    UNION ALL SELECT agency, 'unknown_shape', shape_id FROM trips ANTI JOIN shapes USING (agency, shape_id)
    UNION ALL SELECT agency, 'unknown_trip', trip_id FROM stop_times ANTI JOIN trips USING (agency, trip_id)
    UNION ALL SELECT agency, 'unknown_stop', stop_id FROM stop_times ANTI JOIN stops USING (agency, stop_id)
    UNION ALL SELECT agency, 'unserved_stop', stop_id FROM stops ANTI JOIN stop_times USING (agency, stop_id)
    UNION ALL SELECT agency, 'bad_time', trip_id FROM parsed_stop_times WHERE seconds IS NULL AND NOT blank
    UNION ALL SELECT agency, 'bad_position', stop_id FROM stops
    WHERE NOT coalesce(abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
               AND (stop_lat <> 0 OR stop_lon <> 0), false)
)
SELECT agency, problem, item_id, count(*) AS row_count
FROM offending
WHERE item_id IS NOT NULL
GROUP BY agency, problem, item_id
HAVING count(*) > 1 OR problem NOT LIKE 'repeated%'
