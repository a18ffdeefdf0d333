-- uses: summary_backfill, delay_backfill
WITH settled AS (
    SELECT * FROM (SELECT * FROM delay_archive UNION ALL BY NAME SELECT * FROM delay_backfill)
    WHERE day IS NOT NULL AND "timestamp" IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY agency, day, trip_id, stop_id, stop_sequence
        ORDER BY "timestamp", vehicle_id, route_id, direction_id, delay_seconds) = 1
), pairs AS (
    SELECT agency, day, route_id, stop_id, count(DISTINCT trip_id) AS n, avg(delay_seconds) AS m
    FROM settled GROUP BY ALL
), recomputed (level, agency, item_id, date, total_trips, mean_delay, std_delay) AS (
    SELECT 'agency', agency, agency, day, count(DISTINCT trip_id),
           avg(delay_seconds), stddev_samp(delay_seconds)
    FROM settled GROUP BY agency, day
    UNION ALL
    SELECT 'stop', agency, stop_id, day, sum(n)::BIGINT, sum(m * n) / sum(n), NULL
    FROM pairs GROUP BY agency, stop_id, day
    UNION ALL
    SELECT 'route', agency, route_id, day, sum(n)::BIGINT, sum(m * n) / sum(n), NULL
    FROM pairs WHERE route_id IS NOT NULL GROUP BY agency, route_id, day
)
SELECT r.*,
       CASE WHEN touched IS NULL THEN 'kept' WHEN s.total_trips IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM recomputed r
LEFT JOIN summary_backfill s USING (level, agency, item_id, date)
LEFT JOIN (SELECT DISTINCT agency, day AS date, true AS touched FROM delay_backfill) USING (agency, date)
