SELECT *, coalesce(abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
           AND (stop_lat <> 0 OR stop_lon <> 0), false) AS located
FROM stops WHERE stop_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY agency, stop_id ORDER BY stop_name, stop_lat, stop_lon) = 1
