SELECT * FROM trips WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agency, trip_id ORDER BY route_id, trip_headsign, direction_id, shape_id) = 1
