-- uses: run_arrivals
SELECT agency, trip_id, min("timestamp") AS run_start, max("timestamp") AS run_end,
       first(day ORDER BY place) AS day, first(route_id ORDER BY place) AS route_id,
       first(vehicle_id ORDER BY place) AS vehicle_id, count(*) AS arrivals,
       first(delay_seconds ORDER BY place) AS first_delay, last(delay_seconds ORDER BY place) AS last_delay,
       max(delay_seconds) AS max_delay
FROM (
    SELECT *, count(*) FILTER (seconds > 21600) OVER (PARTITION BY agency, trip_id ORDER BY place) AS run
    FROM run_arrivals
)
GROUP BY agency, trip_id, run
