-- uses: route_stop_daily_stats
SELECT agency, stop_id, day AS date, sum(total_trips)::BIGINT AS total_trips,
       sum(mean_delay * total_trips) / sum(total_trips) AS mean_delay
FROM route_stop_daily_stats
GROUP BY agency, stop_id, day
