-- uses: reports, stop_entries
WITH observed AS (
    SELECT agency, stop_id, count(*) AS pings, median(lat) AS seen_lat, median(lon) AS seen_lon
    FROM reports WHERE stopped AND located AND stop_id IS NOT NULL
    GROUP BY agency, stop_id
)
SELECT observed.*,
       2 * 6371000 * asin(sqrt(pow(sin(radians(seen_lat - stop_lat) / 2), 2)
           + cos(radians(stop_lat)) * cos(radians(seen_lat))
           * pow(sin(radians(seen_lon - stop_lon) / 2), 2))) AS offset_m,
       CASE WHEN offset_m IS NULL THEN 'unlocated' WHEN offset_m <= 50 THEN 'confirmed'
            WHEN pings < 3 THEN 'unknown' ELSE 'misplaced' END AS verdict
FROM observed LEFT JOIN (SELECT * FROM stop_entries WHERE located) USING (agency, stop_id)
