-- uses: pings
SELECT topic, "partition", "offset", agency, vehicle_id, "timestamp",
       max("timestamp") OVER (PARTITION BY agency, vehicle_id ORDER BY logged_at, "partition", "offset")
           - "timestamp" AS behind_seconds,
       floor(epoch(logged_at))::BIGINT - "timestamp" AS lag_seconds
FROM pings
WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
QUALIFY behind_seconds > 0
