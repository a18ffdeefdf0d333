-- uses: reports, timetable_time_fill, first_arrival
WITH steps AS (
    SELECT agency, trip_id, vehicle_id, timezone, "timestamp" AS ended, current_stop_sequence AS reached,
           lag("timestamp") OVER along AS began, lag(current_stop_sequence) OVER along AS aimed,
           lag(stopped) OVER along AS stood
    FROM reports WHERE trip_id IS NOT NULL AND current_stop_sequence IS NOT NULL
    WINDOW along AS (PARTITION BY agency, vehicle_id, trip_id ORDER BY "timestamp")
), passages AS (
    SELECT *, began + (ended - began) * row_number() OVER (step ORDER BY stop_sequence)
                  // (count(*) OVER step + 1) AS passed,
           (to_timestamp(passed) AT TIME ZONE timezone)::DATE AS day
    FROM steps JOIN timetable_time_fill USING (agency, trip_id)
    WHERE ended - began <= 120 AND stop_sequence < reached
      AND (stop_sequence > aimed OR stop_sequence = aimed AND NOT stood)
    WINDOW step AS (PARTITION BY agency, vehicle_id, ended)
), placed AS (
    SELECT *, [passed - epoch(wall AT TIME ZONE timezone) + if(
                   to_timestamp(epoch(wall AT TIME ZONE timezone) - 3600) AT TIME ZONE timezone = wall,
                   3600, 0)
               FOR wall IN [day + to_seconds(shift * 86400 + arrival_seconds % 86400)
                            FOR shift IN [-1, 0, 1]]] AS delays
    FROM passages
)
SELECT agency, day, trip_id, stop_id, stop_sequence, vehicle_id, passed AS "timestamp",
       ended - began AS window_seconds,
       list_filter(delays, lambda d: abs(d) = list_min([abs(e) FOR e IN delays]))[1] AS delay_seconds
FROM placed ANTI JOIN first_arrival USING (agency, day, trip_id, stop_id, stop_sequence)
QUALIFY row_number() OVER (
    PARTITION BY agency, day, trip_id, stop_id, stop_sequence
    ORDER BY passed, vehicle_id, window_seconds) = 1
