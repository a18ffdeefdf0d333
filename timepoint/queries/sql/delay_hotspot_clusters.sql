-- uses: stop_delay_heatmap
WITH RECURSIVE late AS (
    SELECT * FROM stop_delay_heatmap
    WHERE round(mean_delay, 3) > 120 AND coalesce(abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
               AND (stop_lat <> 0 OR stop_lon <> 0), false)
), near AS (
    SELECT agency, a.stop_id AS here, b.stop_id AS there
    FROM late a JOIN late b USING (agency)
    WHERE 2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
               + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
               * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2))))) <= 500
), reach AS (
    SELECT agency, stop_id, stop_id AS here FROM late
    UNION
    SELECT agency, stop_id, there FROM reach JOIN near USING (agency, here)
)
SELECT agency, stop_id, hotspot, count(*) OVER spot AS hotspot_stops,
       avg(mean_delay) OVER spot AS hotspot_delay
FROM late JOIN (SELECT agency, stop_id, min(here) AS hotspot FROM reach GROUP BY ALL) USING (agency, stop_id)
WINDOW spot AS (PARTITION BY agency, hotspot)
