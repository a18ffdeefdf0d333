-- uses: run_arrivals
SELECT agency, from_stop_id, stop_id AS to_stop_id, count(*) AS traversals, avg(seconds) AS mean_seconds,
       median(seconds::DOUBLE) AS median_seconds, avg(delay_seconds - previous_delay) AS mean_delay_gain
FROM run_arrivals
WHERE seconds <= 21600 AND stop_sequence > from_sequence
GROUP BY agency, from_stop_id, stop_id
