-- uses: archive_compaction
SELECT agency, route_id, direction_id, stop_id, count(*) AS headways, avg(gap) AS mean_headway,
       stddev_samp(gap) AS std_headway, sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait
FROM (
    SELECT *, "timestamp" - lag("timestamp") OVER (
        PARTITION BY agency, route_id, direction_id, stop_id ORDER BY "timestamp") AS gap
    FROM archive_compaction WHERE route_id IS NOT NULL AND direction_id IS NOT NULL
)
WHERE gap <= 3600
GROUP BY agency, route_id, direction_id, stop_id
