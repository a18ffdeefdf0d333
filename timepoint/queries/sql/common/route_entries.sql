SELECT * FROM routes WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agency, route_id
    ORDER BY route_short_name, route_long_name, route_desc, route_type, route_color) = 1
