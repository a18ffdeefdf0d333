-- uses: archive_compaction
SELECT agency, route_id, isodow(clock) >= 6 AS weekend, hour(clock)::INT AS local_hour, count(*) AS arrivals,
       quantile_cont(delay_seconds, 0.5) AS p50, quantile_cont(delay_seconds, 0.9) AS p90,
       quantile_cont(delay_seconds, 0.95) AS p95
FROM (
    SELECT *, to_timestamp("timestamp") AT TIME ZONE timezone AS clock
    FROM archive_compaction JOIN agencies USING (agency)
)
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
GROUP BY ALL
