-- uses: pings, parsed_stop_times
SELECT topic, "partition", "offset", p.agency, local_time::DATE AS day, p.trip_id, p.stop_id,
       current_stop_sequence AS stop_sequence,
       CASE WHEN p.trip_id IS NULL OR p.stop_id IS NULL OR current_stop_sequence IS NULL THEN 'incomplete'
            WHEN count(s.trip_id) = 0 THEN 'unknown_trip'
            WHEN count(*) FILTER (s.stop_id = p.stop_id) = 0 THEN 'stop_not_on_trip'
            WHEN count(*) FILTER (s.stop_id = p.stop_id AND s.stop_sequence = current_stop_sequence) = 0
                 THEN 'wrong_sequence'
            ELSE 'untimed' END AS reason
FROM pings p LEFT JOIN parsed_stop_times s ON s.agency = p.agency AND s.trip_id = p.trip_id
WHERE stopped AND "timestamp" IS NOT NULL
GROUP BY topic, "partition", "offset", p.agency, local_time, p.trip_id, p.stop_id, current_stop_sequence
HAVING count(*) FILTER (s.stop_id = p.stop_id AND s.stop_sequence = current_stop_sequence AND NOT blank) = 0
