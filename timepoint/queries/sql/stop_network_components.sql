WITH RECURSIVE links AS (
    SELECT DISTINCT agency, a.stop_id AS here, b.stop_id AS there
    FROM stop_times a JOIN stop_times b USING (agency, trip_id)
    WHERE a.stop_id IS NOT NULL AND b.stop_id IS NOT NULL
), reach AS (
    SELECT agency, here AS stop_id, here FROM links
    UNION
    SELECT agency, stop_id, there FROM reach JOIN links USING (agency, here)
)
SELECT agency, stop_id, min(here) AS component,
       count(*) OVER (PARTITION BY agency, min(here)) AS component_stops
FROM reach
GROUP BY agency, stop_id
