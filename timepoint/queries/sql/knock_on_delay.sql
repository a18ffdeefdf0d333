-- uses: trip_run_profiles
SELECT agency, route_id, count(*) AS turns, avg(x) AS mean_inherited, avg(y) AS mean_next,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT *, lag(last_delay) OVER along AS x, first_delay AS y,
           run_start - lag(run_end) OVER along AS layover
    FROM trip_run_profiles WHERE vehicle_id IS NOT NULL
    WINDOW along AS (PARTITION BY agency, vehicle_id ORDER BY run_start, trip_id)
)
WHERE layover BETWEEN 0 AND 1800 AND route_id IS NOT NULL
GROUP BY agency, route_id
