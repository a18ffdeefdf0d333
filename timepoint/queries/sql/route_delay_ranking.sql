-- uses: route_week, representative_trip
SELECT agency, side,
       (row_number() OVER (
           PARTITION BY agency, side ORDER BY if(side = 'top', -mean_delay, mean_delay), route_id
       ))::INT AS rank,
       route_id, mean_delay, total_trips, trip_id, trip_headsign, shape_id, route_short_name,
       '#' || nullif(route_color, '') AS route_color, route_path
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM route_week JOIN agencies USING (agency))
LEFT JOIN representative_trip USING (agency, route_id)
QUALIFY rank <= 5
