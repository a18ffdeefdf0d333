-- uses: reports
SELECT agency, vehicle_id, frame, lat, lon, trip_id, (frame - "timestamp")::INT AS age_seconds
FROM (
    SELECT *, unnest(generate_series(("timestamp" + 59) // 60 * 60, "timestamp" + 299, 60)) AS frame
    FROM reports WHERE located
)
QUALIFY row_number() OVER (PARTITION BY agency, vehicle_id, frame ORDER BY "timestamp" DESC) = 1
