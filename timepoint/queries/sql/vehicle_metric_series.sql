-- uses: track_points
SELECT agency, vehicle_id, metric, "timestamp", value
FROM track_points UNPIVOT (value FOR metric IN (lat, lon, speed, bearing))
