-- uses: reports, trip_entries, shape_paths
WITH segments AS (
    SELECT agency, shape_id, unnest(route_path) AS a, unnest(route_path[2:] || route_path[-1:]) AS b
    FROM shape_paths
), flat AS (
    SELECT agency, vehicle_id, "timestamp", trip_id, shape_id, lat, lon, 111195 * cos(radians(lat)) AS east,
           (a[2] - lon) * east AS x, (a[1] - lat) * 111195 AS y,
           (b[2] - a[2]) * east AS dx, (b[1] - a[1]) * 111195 AS dy,
           if(dx = 0 AND dy = 0, 0, least(greatest(-(x * dx + y * dy) / (dx * dx + dy * dy), 0), 1)) AS t
    FROM reports JOIN trip_entries USING (agency, trip_id) JOIN segments USING (agency, shape_id)
    WHERE located
)
SELECT agency, vehicle_id, "timestamp", trip_id, shape_id, lat, lon,
       min(sqrt(pow(x + t * dx, 2) + pow(y + t * dy, 2))) AS offset_m
FROM flat
GROUP BY ALL
HAVING offset_m > 100
