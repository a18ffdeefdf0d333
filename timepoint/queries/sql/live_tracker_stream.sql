-- uses: track_points
SELECT agency, vehicle_id, max(track_start) AS track_start, count(*) FILTER (newest) AS points,
       max("timestamp") AS "timestamp", arg_max(lat, "timestamp") AS lat, arg_max(lon, "timestamp") AS lon,
       arg_max(speed, "timestamp") FILTER (newest) AS speed,
       arg_max(bearing, "timestamp") FILTER (newest) AS bearing,
       arg_max(trip_id, "timestamp") FILTER (trip_id <> '') AS trip_id,
       arg_max(route_id, "timestamp") FILTER (route_id <> '') AS route_id
FROM (
    SELECT *, track_start = max(track_start) OVER (PARTITION BY agency, vehicle_id) AS newest
    FROM track_points
)
GROUP BY agency, vehicle_id
