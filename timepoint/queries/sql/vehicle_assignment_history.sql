-- uses: reports
SELECT agency, vehicle_id, min("timestamp") AS valid_from,
       lead(min("timestamp")) OVER (PARTITION BY agency, vehicle_id ORDER BY min("timestamp")) AS valid_to,
       trip_id, arg_max(route_id, "timestamp") FILTER (route_id <> '') AS route_id, count(*) AS pings
FROM (
    SELECT *, row_number() OVER (PARTITION BY agency, vehicle_id ORDER BY "timestamp")
            - row_number() OVER (PARTITION BY agency, vehicle_id, trip_id ORDER BY "timestamp") AS period
    FROM reports WHERE trip_id <> ''
)
GROUP BY agency, vehicle_id, trip_id, period
