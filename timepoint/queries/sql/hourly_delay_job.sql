-- uses: candidate_facts
SELECT c.* EXCLUDE (topic, "partition", "offset")
FROM candidate_facts c
LEFT JOIN offset_ledger l ON l.topic = c.topic AND l."partition" = c."partition" AND job_type = 'batch_job'
WHERE next_offset IS NULL OR "offset" >= next_offset
QUALIFY rank() OVER (
    PARTITION BY agency, day, trip_id, stop_id, stop_sequence
    ORDER BY "timestamp", vehicle_id, route_id, direction_id, c."partition", "offset") = 1
