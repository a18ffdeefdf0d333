-- uses: timetable_time_fill
WITH RECURSIVE links AS (
    SELECT agency, stop_id, lead(stop_id) OVER (PARTITION BY agency, trip_id ORDER BY stop_sequence) AS there
    FROM timetable_time_fill QUALIFY there <> stop_id
), nodes AS MATERIALIZED (
    SELECT agency, stop_id, count(there) AS outgoing, count(*) OVER (PARTITION BY agency) AS n
    FROM (SELECT DISTINCT agency, stop_id FROM timetable_time_fill) LEFT JOIN links USING (agency, stop_id)
    GROUP BY agency, stop_id
), shares AS MATERIALIZED (
    SELECT agency, stop_id, there, 1 / outgoing AS share FROM links JOIN nodes USING (agency, stop_id)
    UNION ALL
    SELECT agency, a.stop_id, b.stop_id, if(a.outgoing = 0, 1 / a.n, 0)
    FROM nodes a JOIN nodes b USING (agency) WHERE a.outgoing = 0 OR a.stop_id = b.stop_id
), scores AS (
    SELECT agency, stop_id, n, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT agency, there, n, iteration + 1, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN shares USING (agency, stop_id) WHERE iteration < 20
    GROUP BY agency, there, n, iteration
)
SELECT agency, stop_id, score FROM scores WHERE iteration = 20
