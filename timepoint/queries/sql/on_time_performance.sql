-- uses: archive_compaction
SELECT CASE grouping(route_id, day) WHEN 0 THEN 'route_day' WHEN 1 THEN 'route' ELSE 'agency' END AS level,
       agency, route_id, day,
       count(*) FILTER (delay_seconds < -60) AS early,
       count(*) FILTER (delay_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (delay_seconds > 300) AS late,
       on_time / count(*) AS on_time_share
FROM archive_compaction
WHERE route_id IS NOT NULL AND delay_seconds IS NOT NULL
GROUP BY agency, ROLLUP (route_id, day)
