-- uses: track_points
SELECT agency, vehicle_id, "timestamp", track_start, lat, lon, speed, bearing, trip_id, route_id
FROM track_points
