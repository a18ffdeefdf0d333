-- uses: headway_regularity, timetable_time_fill, trip_entries
WITH planned AS (
    SELECT agency, route_id, direction_id, stop_id,
           due - coalesce(lag(due) OVER (platform ORDER BY due), max(due) OVER platform - 86400) AS gap
    FROM (SELECT *, arrival_seconds::BIGINT % 86400 AS due FROM timetable_time_fill)
    JOIN trip_entries USING (agency, trip_id)
    WHERE due IS NOT NULL
    WINDOW platform AS (PARTITION BY agency, route_id, direction_id, stop_id)
)
SELECT agency, route_id, direction_id, stop_id, expected_wait AS actual_wait,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS scheduled_wait,
       expected_wait - scheduled_wait AS excess_wait
FROM planned JOIN headway_regularity USING (agency, route_id, direction_id, stop_id)
WHERE gap <= 3600
GROUP BY agency, route_id, direction_id, stop_id, expected_wait
HAVING excess_wait IS NOT NULL
