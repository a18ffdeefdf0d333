-- uses: reports
SELECT agency, vehicle_id, "timestamp", "partition", "offset", trip_id, route_id, stop_id, current_status,
       lat, lon, speed, bearing
FROM reports
