-- uses: hub_stops
WITH RECURSIVE direct AS (
    SELECT DISTINCT agency, a.stop_id, b.stop_id AS there
    FROM timetable_time_fill a JOIN timetable_time_fill b USING (agency, trip_id)
    WHERE b.stop_sequence > a.stop_sequence
), reach (agency, stop_id, rides) USING KEY (agency, stop_id) AS (
    SELECT agency, stop_id, 0 FROM hub_stops WHERE hub
    UNION ALL
    SELECT DISTINCT d.agency, there, reach.rides + 1
    FROM reach JOIN direct d USING (agency, stop_id)
    ANTI JOIN recurring.reach seen ON seen.agency = d.agency AND seen.stop_id = there
)
SELECT agency, stop_id, rides FROM hub_stops LEFT JOIN reach USING (agency, stop_id)
