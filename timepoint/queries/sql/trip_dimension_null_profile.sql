-- uses: trip_dimension_build
SELECT agency, column_name, count(*) - count(cell) AS nulls, count(*) AS total_rows
FROM (SELECT * REPLACE (route_path::VARCHAR AS route_path) FROM trip_dimension_build)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    trip_id, route_id, trip_headsign, shape_id, route_short_name, route_color, route_path))
GROUP BY agency, column_name
