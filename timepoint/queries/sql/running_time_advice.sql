-- uses: run_arrivals
SELECT agency, route_id, from_stop_id, stop_id AS to_stop_id, count(*) AS traversals,
       avg(seconds - (delay_seconds - previous_delay)) AS scheduled_seconds,
       quantile_cont(seconds::DOUBLE, 0.5) AS median_seconds,
       quantile_cont(seconds::DOUBLE, 0.85) AS reliable_seconds,
       CASE WHEN traversals < 10 THEN 'unknown'
            WHEN round(median_seconds - scheduled_seconds, 3) > 15 THEN 'lengthen'
            WHEN round(scheduled_seconds - reliable_seconds, 3) > 15 THEN 'shorten'
            ELSE 'keep' END AS advice
FROM run_arrivals
WHERE seconds <= 21600 AND stop_sequence > from_sequence AND route_id IS NOT NULL
GROUP BY agency, route_id, from_stop_id, stop_id
