-- uses: stop_weeks
SELECT agency, stop_id, mean_delay, q1, q3,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN mean_delay < lower_fence THEN 'early' WHEN mean_delay > upper_fence THEN 'late'
            ELSE 'inside' END AS verdict
FROM stop_weeks
JOIN (
    SELECT agency, quantile_cont(mean_delay, 0.25) AS q1, quantile_cont(mean_delay, 0.75) AS q3
    FROM stop_weeks GROUP BY agency
) USING (agency)
