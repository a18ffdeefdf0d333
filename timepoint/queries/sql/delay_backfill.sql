-- uses: candidate_facts
SELECT * EXCLUDE (topic, "partition", "offset")
FROM candidate_facts
QUALIFY row_number() OVER (
    PARTITION BY agency, day, trip_id, stop_id, stop_sequence
    ORDER BY "timestamp", vehicle_id, route_id, direction_id, arrival_time) = 1
