-- uses: live_vehicles, labelled_trips
SELECT agency, vehicle_id, [[p.lon, p.lat, p.time] FOR p IN track[:5]] AS path,
       ((heading + 180) % 360 + 360) % 360 AS bearing, trip_id, reported_route_id AS route_id,
       CASE WHEN regexp_full_match(route_color, '#*[0-9a-fA-F]{6}')
            THEN [try_cast('0x' || substr(ltrim(route_color, '#'), place, 2) AS INT) FOR place IN [1, 3, 5]]
       END AS route_color,
       trip_headsign, route_short_name
FROM live_vehicles JOIN labelled_trips USING (agency, trip_id)
WHERE active AND trip_headsign IS NOT NULL AND route_short_name IS NOT NULL
