-- uses: pings
WITH RECURSIVE newer AS (
    SELECT agency, vehicle_id, "timestamp", lat, lon, trip_id
    FROM pings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND located
    QUALIFY "timestamp" > coalesce(max("timestamp") OVER (
        PARTITION BY agency, vehicle_id ORDER BY logged_at, "partition", "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)
), used AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY agency, vehicle_id ORDER BY "timestamp") AS place FROM newer
), walk AS (
    SELECT agency, vehicle_id, place, "timestamp" AS last_time,
           {'time': "timestamp", 'lat': lat, 'lon': lon, 'trip_id': trip_id} AS anchor
    FROM used WHERE place = 1
    UNION ALL
    SELECT p.agency, p.vehicle_id, p.place, "timestamp",
           CASE WHEN "timestamp" - last_time <= 120
                 AND 2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(lat - anchor.lat) / 2), 2)
                     + cos(radians(anchor.lat)) * cos(radians(lat))
                     * pow(sin(radians(lon - anchor.lon) / 2), 2))))) <= 30
                THEN anchor ELSE {'time': "timestamp", 'lat': lat, 'lon': lon, 'trip_id': trip_id} END
    FROM walk w JOIN used p ON p.agency = w.agency AND p.vehicle_id = w.vehicle_id AND p.place = w.place + 1
)
SELECT agency, vehicle_id, anchor.time AS stalled_from, max(last_time) AS stalled_to,
       anchor.lat AS lat, anchor.lon AS lon, anchor.trip_id AS trip_id, count(*) AS pings
FROM walk
GROUP BY ALL
HAVING max(last_time) - min(last_time) >= 300
