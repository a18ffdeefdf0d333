-- uses: route_days
SELECT d.agency, d.route_id, d.date, d.mean_delay, count(h.mean_delay)::INT AS history_days,
       avg(h.mean_delay) AS baseline,
       CASE WHEN history_days >= 5 AND stddev_samp(h.mean_delay) >= 0.001
            THEN (d.mean_delay - baseline) / stddev_samp(h.mean_delay) END AS z_score,
       coalesce(abs(z_score) > 3, false) AS anomaly
FROM route_days d
LEFT JOIN route_days h
    ON h.agency = d.agency AND h.route_id = d.route_id AND h.date BETWEEN d.date - 14 AND d.date - 1
WHERE d.mean_delay IS NOT NULL
GROUP BY d.agency, d.route_id, d.date, d.mean_delay
