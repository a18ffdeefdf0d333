-- The fact that each stopped ping would give with each of its timetable rows. DuckDB reads a
-- repeated clock time as its second pass, so the hour before is tried too.
-- uses: pings, parsed_stop_times
SELECT topic, "partition", "offset", agency, day, trip_id, stop_id, route_id, direction_id, stop_sequence,
       vehicle_id, "timestamp", strftime(local_time, '%Y-%m-%d %H:%M:%S') AS timestamp_ts,
       strftime(walls[1], '%H:%M:%S') AS arrival_time,
       list_filter(delays, lambda d: abs(d) = list_min([abs(e) FOR e IN delays]))[1] AS delay_seconds
FROM (
    SELECT *, ["timestamp" - epoch(wall AT TIME ZONE timezone) + if(
                   to_timestamp(epoch(wall AT TIME ZONE timezone) - 3600) AT TIME ZONE timezone = wall,
                   3600, 0) FOR wall IN walls] AS delays
    FROM (
        SELECT p.*, stop_sequence, local_time::DATE AS day,
               [local_time::DATE + to_seconds(shift * 86400 + seconds % 86400)
                FOR shift IN [-1, 0, 1]] AS walls
        FROM pings p
        JOIN parsed_stop_times s ON s.agency = p.agency AND s.trip_id = p.trip_id
             AND s.stop_id = p.stop_id AND s.stop_sequence = p.current_stop_sequence
        WHERE stopped AND "timestamp" IS NOT NULL AND NOT blank
    )
)
