-- uses: parsed_stop_times
WITH calls AS (
    SELECT *, (dense_rank() OVER (PARTITION BY agency, trip_id ORDER BY stop_sequence))::INT AS call_no
    FROM parsed_stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agency, trip_id, stop_sequence ORDER BY seconds, stop_id) = 1
), timed AS (
    SELECT * FROM calls WHERE seconds IS NOT NULL
)
SELECT c.agency, c.trip_id, c.stop_sequence, c.call_no, c.stop_id,
       coalesce(c.seconds, a.seconds + floor(
           (b.seconds - a.seconds)::BIGINT * (c.call_no - a.call_no) / (b.call_no - a.call_no)
       ))::INT AS arrival_seconds,
       CASE WHEN c.seconds IS NOT NULL THEN 'timed' WHEN arrival_seconds IS NOT NULL THEN 'filled'
            ELSE 'open' END AS source
FROM calls c
ASOF LEFT JOIN timed a ON a.agency = c.agency AND a.trip_id = c.trip_id AND c.call_no > a.call_no
ASOF LEFT JOIN timed b ON b.agency = c.agency AND b.trip_id = c.trip_id AND c.call_no < b.call_no
