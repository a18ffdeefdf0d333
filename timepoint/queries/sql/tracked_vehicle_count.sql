-- uses: live_vehicles, labelled_trips
SELECT agency, city, count(vehicle_id) AS known_vehicles, count(*) FILTER (active) AS active_vehicles,
       count(route_id) FILTER (active) AS shown_vehicles
FROM agencies LEFT JOIN live_vehicles USING (agency) LEFT JOIN labelled_trips USING (agency, trip_id)
GROUP BY agency, city
