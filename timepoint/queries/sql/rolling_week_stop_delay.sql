-- uses: stop_days
SELECT agency, stop_id, end_date, count(*)::INT AS days, sum(total_trips)::BIGINT AS total_trips,
       avg(mean_delay) AS mean_delay
FROM stop_days JOIN (SELECT DISTINCT agency, date AS end_date FROM stop_days) USING (agency)
WHERE date BETWEEN end_date - 6 AND end_date
GROUP BY agency, stop_id, end_date
