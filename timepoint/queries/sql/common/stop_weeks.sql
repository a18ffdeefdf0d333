-- uses: stop_days
SELECT agency, stop_id, avg(mean_delay) AS mean_delay, sum(total_trips)::BIGINT AS total_trips
FROM stop_days
WHERE date BETWEEN DATE '2024-03-02' AND DATE '2024-03-08'
GROUP BY agency, stop_id
HAVING count(mean_delay) > 0
