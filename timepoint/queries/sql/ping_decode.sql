-- uses: pings
SELECT topic, "partition", "offset", agency, entity_id, trip_id, route_id, direction_id, lat, lon, bearing,
       odometer, speed, "timestamp", stop_id, current_status, current_stop_sequence, vehicle_id, label
FROM pings
