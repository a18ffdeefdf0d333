-- uses: trip_run_profiles
WITH in_hours AS (
    SELECT agency, run_start, run_end,
           unnest(generate_series(run_start // 3600 * 3600, run_end, 3600)) AS hour_start
    FROM trip_run_profiles
), counted AS (
    SELECT agency, hour_start, moment, count(*) AS runs,
           count(*) FILTER (moment BETWEEN run_start AND run_end) AS under_way
    FROM (SELECT DISTINCT agency, hour_start, greatest(run_start, hour_start) AS moment FROM in_hours)
    JOIN in_hours USING (agency, hour_start)
    GROUP BY agency, hour_start, moment
)
SELECT agency, hour_start, runs, under_way AS peak, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY agency, hour_start ORDER BY under_way DESC, moment) = 1
