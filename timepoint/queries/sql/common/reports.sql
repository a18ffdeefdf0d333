-- The first ping in log order per vehicle and second.
-- uses: pings
SELECT * FROM pings
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY agency, vehicle_id, "timestamp" ORDER BY logged_at, "partition", "offset") = 1
