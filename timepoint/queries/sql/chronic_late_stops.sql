-- uses: archive_compaction
SELECT agency, stop_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days,
       sum(measured)::BIGINT AS arrivals, max(mean) AS worst_mean
FROM (
    SELECT agency, stop_id, day, count(delay_seconds) AS measured, avg(delay_seconds) AS mean,
           day - (row_number() OVER (PARTITION BY agency, stop_id ORDER BY day))::INT AS streak
    FROM archive_compaction GROUP BY agency, stop_id, day HAVING mean > 180
)
GROUP BY agency, stop_id, streak
HAVING count(*) >= 3
