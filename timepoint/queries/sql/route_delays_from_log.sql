-- uses: delay_backfill
SELECT agency, route_id, day AS date, sum(trips)::BIGINT AS total_trips,
       sum(mean * trips) / sum(trips) AS mean_delay
FROM (
    SELECT agency, day, route_id, stop_id, count(DISTINCT trip_id) AS trips, avg(delay_seconds) AS mean
    FROM delay_backfill WHERE route_id IS NOT NULL GROUP BY ALL
)
GROUP BY agency, route_id, day
