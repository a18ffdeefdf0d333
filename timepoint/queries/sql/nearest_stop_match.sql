-- uses: reports, stop_entries
WITH standing AS (
    SELECT * FROM reports WHERE stopped AND located
), nearest AS (
    SELECT agency, vehicle_id, "timestamp", s.stop_id AS nearest_stop_id,
           2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(stop_lat - lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(stop_lat))
               * pow(sin(radians(stop_lon - lon) / 2), 2))))) AS distance_m
    FROM standing JOIN stop_entries s USING (agency)
    WHERE s.located AND distance_m <= 100
    QUALIFY row_number() OVER (
        PARTITION BY agency, vehicle_id, "timestamp" ORDER BY distance_m, s.stop_id) = 1
)
SELECT agency, vehicle_id, "timestamp", stop_id AS reported_stop_id, nearest_stop_id, distance_m,
       CASE WHEN nearest_stop_id IS NULL THEN 'none' WHEN stop_id IS NULL THEN 'filled'
            WHEN stop_id = nearest_stop_id THEN 'agrees' ELSE 'differs' END AS verdict
FROM standing LEFT JOIN nearest USING (agency, vehicle_id, "timestamp")
