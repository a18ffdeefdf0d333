-- uses: pings
SELECT agency, route_id, "timestamp" // 300 * 300 AS window_start, count(*) AS messages,
       count(*) FILTER (stopped) AS stopped_messages, count(DISTINCT vehicle_id) AS vehicles
FROM pings
WHERE "timestamp" IS NOT NULL AND route_id <> ''
GROUP BY ALL
