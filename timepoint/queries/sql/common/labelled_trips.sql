-- uses: trip_entries, route_entries
SELECT agency, trip_id, route_id, trip_headsign, shape_id, route_short_name, route_color
FROM trip_entries JOIN route_entries USING (agency, route_id)
