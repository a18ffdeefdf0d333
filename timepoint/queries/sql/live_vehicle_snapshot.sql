-- uses: live_vehicles, labelled_trips
SELECT city, agency, vehicle_id, [[p.lat, p.lon] FOR p IN track[:5]] AS trail,
       track[1].lat AS lat, track[1].lon AS lon,
       strftime(to_timestamp(track[1].time) AT TIME ZONE timezone, '%-I:%M %p') AS last_timestamp,
       ((heading + 180) % 360 + 360) % 360 AS bearing, '#' || nullif(route_color, '') AS route_color,
       coalesce(trip_headsign, '') AS trip_headsign, coalesce(route_short_name, '') AS route_short_name,
       trip_id, route_id
FROM live_vehicles JOIN labelled_trips USING (agency, trip_id) JOIN agencies USING (agency)
WHERE active
