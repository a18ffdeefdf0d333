-- The pings that the movement filter sees, numbered per vehicle in both orders.
-- uses: pings
SELECT topic, "partition", "offset", logged_at, agency, vehicle_id, "timestamp",
       lat, lon, speed, bearing, trip_id, route_id,
       row_number() OVER (
           PARTITION BY agency, vehicle_id ORDER BY logged_at, "partition", "offset") AS log_no,
       row_number() OVER (
           PARTITION BY agency, vehicle_id ORDER BY "timestamp", "partition", "offset") AS event_no
FROM pings
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
