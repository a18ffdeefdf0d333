-- uses: file_records
WITH texts AS (
    SELECT agency, release_id, file_name, cell['trip_id'] AS trip_id, cell['route_id'] AS route_id,
           cell['trip_headsign'] AS trip_headsign, cell['shape_id'] AS shape_id
    FROM file_records WHERE file_name = 'trips.txt'
    UNION ALL BY NAME
    SELECT agency, release_id, file_name, cell['route_id'] AS route_id,
           cell['route_short_name'] AS route_short_name, cell['route_color'] AS route_color
    FROM file_records WHERE file_name = 'routes.txt'
    UNION ALL BY NAME
    SELECT agency, release_id, file_name, cell['stop_id'] AS stop_id, cell['stop_name'] AS stop_name,
           try_cast(cell['stop_lat'] AS DOUBLE) AS y, try_cast(cell['stop_lon'] AS DOUBLE) AS x
    FROM file_records WHERE file_name = 'stops.txt'
    UNION ALL BY NAME
    SELECT agency, release_id, file_name, cell['shape_id'] AS shape_id, cell['shape_pt_sequence'] AS place,
           try_cast(cell['shape_pt_lat'] AS DOUBLE) AS y, try_cast(cell['shape_pt_lon'] AS DOUBLE) AS x
    FROM file_records WHERE file_name = 'shapes.txt'
)
SELECT * EXCLUDE (place, y, x),
       try_cast(regexp_extract(place, '^ *([0-9]{1,9}) *$', 1) AS INT) AS shape_pt_sequence,
       if(isfinite(y), y, NULL) AS lat, if(isfinite(x), x, NULL) AS lon
FROM texts
