-- uses: pings, reports
WITH seconds AS (
    SELECT agency, vehicle_id, "timestamp", count(DISTINCT nullif(trip_id, '')) AS trips,
           radians(min(lat) FILTER (located)) AS south, radians(max(lat) FILTER (located)) AS north,
           radians(max(lon) FILTER (located) - min(lon) FILTER (located)) AS width
    FROM pings GROUP BY ALL
), steps AS (
    SELECT *, "timestamp" - lag("timestamp") OVER along AS gap, lag(trip_id) OVER along AS last_trip,
           2 * 6371000 * asin(sqrt(pow(sin((north - south) / 2), 2)
               + cos(south) * cos(north) * pow(sin(width / 2), 2))) AS apart
    FROM reports JOIN seconds USING (agency, vehicle_id, "timestamp")
    WINDOW along AS (PARTITION BY agency, vehicle_id ORDER BY "timestamp")
)
SELECT agency, vehicle_id, count(*) AS reports, count(*) FILTER (gap <= 300) AS steps,
       count(*) FILTER (gap <= 300 AND nullif(trip_id, '') <> nullif(last_trip, '')) AS trip_switches,
       count(*) FILTER (trips > 1 OR apart > 1000) AS conflicts,
       count(*) FILTER ("timestamp" - floor(epoch(logged_at)) > 60) AS reports_ahead,
       trip_switches > count(*) FILTER (gap <= 300) / 4 OR conflicts > count(*) / 4 AS shared,
       reports_ahead > count(*) / 4 AS ahead
FROM steps
GROUP BY agency, vehicle_id
