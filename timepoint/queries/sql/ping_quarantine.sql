-- uses: decoded_messages
SELECT topic, "partition", "offset", agency,
       CASE WHEN agency IS NULL THEN 'unknown_topic'
            WHEN coalesce(entity_id, trip_id, route_id, direction_id, stop_id, current_status,
                          vehicle_id, label) IS NULL
             AND coalesce(lat, lon, bearing, odometer, speed, "timestamp", current_stop_sequence) IS NULL
                 THEN 'unreadable'
            WHEN vehicle_id IS NULL THEN 'no_vehicle'
            WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_position' END AS reason,
       value_bytes
FROM decoded_messages
WHERE reason IS NOT NULL
