-- uses: route_days
SELECT *, this_mean - previous_mean AS change,
       if(this_mean IS NULL, NULL,
          row_number() OVER (PARTITION BY agency ORDER BY this_mean DESC, route_id))::INT AS this_rank,
       if(previous_mean IS NULL, NULL,
          row_number() OVER (PARTITION BY agency ORDER BY previous_mean DESC, route_id))::INT AS previous_rank
FROM (
    SELECT agency, route_id,
           avg(mean_delay) FILTER (date BETWEEN DATE '2024-03-02' AND DATE '2024-03-08') AS this_mean,
           avg(mean_delay) FILTER (date BETWEEN DATE '2024-02-24' AND DATE '2024-03-01') AS previous_mean
    FROM route_days GROUP BY agency, route_id
)
WHERE this_mean IS NOT NULL OR previous_mean IS NOT NULL
