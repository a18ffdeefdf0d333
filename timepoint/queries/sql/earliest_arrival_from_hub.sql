-- uses: hub_stops
WITH RECURSIVE hops AS (
    SELECT agency, stop_id, arrival_seconds AS leaves,
           lead(stop_id) OVER along AS there, lead(arrival_seconds) OVER along AS arrives
    FROM timetable_time_fill WHERE arrival_seconds IS NOT NULL
    WINDOW along AS (PARTITION BY agency, trip_id ORDER BY stop_sequence)
), reach AS (
    SELECT agency, stop_id, 25200 AS moment FROM hub_stops WHERE hub
    UNION
    SELECT agency, there, arrives FROM reach JOIN hops USING (agency, stop_id)
    WHERE leaves >= moment AND arrives >= leaves
)
SELECT agency, stop_id, min(moment) AS earliest_seconds
FROM hub_stops LEFT JOIN reach USING (agency, stop_id)
GROUP BY agency, stop_id
