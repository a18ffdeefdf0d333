-- uses: trip_dimension_build
SELECT * FROM trip_dimension_build
QUALIFY row_number() OVER (PARTITION BY agency, route_id ORDER BY trip_id) = 1
