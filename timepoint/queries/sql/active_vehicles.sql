-- uses: live_vehicles
SELECT agency, vehicle_id, track[1].time AS "timestamp", track[1].lat AS lat, track[1].lon AS lon,
       trip_id, reported_route_id AS route_id
FROM live_vehicles
WHERE active
