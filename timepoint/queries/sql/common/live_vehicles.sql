-- Every vehicle as it was known at 2024-03-11 14:00 UTC.
-- uses: track_points
SELECT agency, vehicle_id, 1710165600 - max(track_start) < 300 AS active,
       list({'time': "timestamp", 'lat': lat, 'lon': lon} ORDER BY "timestamp" DESC)
           FILTER (newest) AS track,
       coalesce(arg_max(bearing, "timestamp") FILTER (newest), 0) AS heading,
       arg_max(trip_id, "timestamp") FILTER (trip_id <> '') AS trip_id,
       arg_max(route_id, "timestamp") FILTER (route_id <> '') AS reported_route_id
FROM (
    SELECT *, track_start = max(track_start) OVER (PARTITION BY agency, vehicle_id) AS newest
    FROM track_points WHERE epoch_us(logged_at) <= 1710165600000000
)
GROUP BY agency, vehicle_id
