WITH points AS (
    SELECT agency, shape_id, shape_pt_lat AS lat, shape_pt_lon AS lon, row_number() OVER along AS place,
           lag(shape_pt_lat) OVER along AS last_lat, lag(shape_pt_lon) OVER along AS last_lon
    FROM shapes
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW along AS (PARTITION BY agency, shape_id ORDER BY shape_pt_sequence, shape_pt_lat, shape_pt_lon)
)
SELECT agency, shape_id, list([lat, lon] ORDER BY place) AS route_path,
       list([lon, lat] ORDER BY place) AS route_path_lon_lat, count(*)::INT AS points,
       sum(if(place = 1, 0, 2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - last_lat) / 2), 2)
           + cos(radians(last_lat)) * cos(radians(lat))
           * pow(sin(radians(lon - last_lon) / 2), 2))))))) AS length_m
FROM points
GROUP BY agency, shape_id
