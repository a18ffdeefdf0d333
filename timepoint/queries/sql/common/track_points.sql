-- uses: track_walk
SELECT trackable.*, track_start
FROM trackable JOIN track_walk USING (agency, vehicle_id, log_no)
WHERE accepted
