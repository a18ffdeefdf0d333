-- uses: archive_compaction
SELECT agency, day, route_id, stop_id, count(DISTINCT trip_id) AS total_trips,
       avg(delay_seconds) AS mean_delay, stddev_samp(delay_seconds) AS std_delay
FROM archive_compaction
GROUP BY agency, day, route_id, stop_id
