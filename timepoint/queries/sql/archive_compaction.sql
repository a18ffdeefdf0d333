SELECT *, count(*) OVER (PARTITION BY agency, day, trip_id, stop_id, stop_sequence) AS copies
FROM delay_archive
WHERE day IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agency, day, trip_id, stop_id, stop_sequence
    ORDER BY "timestamp", vehicle_id, route_id, direction_id, delay_seconds, arrival_time, timestamp_ts) = 1
