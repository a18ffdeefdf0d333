-- uses: route_days
SELECT agency, route_id, avg(mean_delay) AS mean_delay, sum(total_trips)::BIGINT AS total_trips
FROM route_days
WHERE date BETWEEN DATE '2024-03-02' AND DATE '2024-03-08'
GROUP BY agency, route_id
HAVING count(mean_delay) > 0
