-- uses: delay_backfill
SELECT agency, route_id, "timestamp" // 300 * 300 - back AS window_start, count(*) AS arrivals,
       avg(delay_seconds) AS mean_delay, max(delay_seconds) AS max_delay,
       count(*) FILTER (delay_seconds > 300) AS late
FROM (SELECT *, unnest([0, 300, 600]) AS back FROM delay_backfill)
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
GROUP BY ALL
