-- uses: stop_days, route_days, agency_days
SELECT 'stop' AS level, agency, stop_id AS item_id, date, total_trips, mean_delay, NULL::DOUBLE AS std_delay
FROM stop_days
UNION ALL SELECT 'route', agency, route_id, date, total_trips, mean_delay, NULL FROM route_days
UNION ALL SELECT 'agency', agency, agency, date, total_trips, mean_delay, std_delay FROM agency_days
