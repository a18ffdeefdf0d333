-- uses: pings
SELECT agency, local_time::DATE AS day, trip_id, stop_id, current_stop_sequence AS stop_sequence,
       "timestamp", vehicle_id, route_id, direction_id
FROM pings
WHERE stopped AND "timestamp" IS NOT NULL
  AND trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agency, day, trip_id, stop_id, stop_sequence
    ORDER BY "timestamp", vehicle_id, route_id, direction_id) = 1
