-- uses: reports
WITH marked AS (
    SELECT *, (stopped AND lag(stopped) OVER along AND stop_id = lag(stop_id) OVER along
               AND "timestamp" - lag("timestamp") OVER along <= 120) IS NOT TRUE AS opens
    FROM reports WINDOW along AS (PARTITION BY agency, vehicle_id ORDER BY "timestamp")
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY agency, vehicle_id ORDER BY "timestamp") AS visit FROM marked
)
SELECT agency, vehicle_id, min("timestamp") AS arrived, max("timestamp") AS last_seen, stop_id,
       first(trip_id ORDER BY "timestamp") AS trip_id, count(*) AS pings, last_seen - arrived AS dwell_seconds
FROM numbered
WHERE stopped AND stop_id IS NOT NULL
GROUP BY agency, vehicle_id, visit, stop_id
