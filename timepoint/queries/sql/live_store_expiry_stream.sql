-- uses: expiry_walk, trackable
SELECT agency, vehicle_id, "timestamp", lat, lon, speed, bearing, expires_at
FROM expiry_walk JOIN trackable USING (agency, vehicle_id, log_no)
WHERE accepted AND expires_at > (SELECT floor(epoch(max(logged_at))) FROM position_log)
QUALIFY opened_by = max(opened_by) OVER (PARTITION BY agency, vehicle_id)
