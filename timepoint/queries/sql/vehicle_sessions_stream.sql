-- uses: pings
WITH gaps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER (
        PARTITION BY agency, vehicle_id ORDER BY "timestamp") AS gap
    FROM pings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY agency, vehicle_id ORDER BY "timestamp") AS spell
    FROM gaps
)
SELECT agency, vehicle_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS messages, max(speed) AS max_speed
FROM numbered
GROUP BY agency, vehicle_id, spell
