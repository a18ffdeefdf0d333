-- uses: reports
SELECT agency, floor(lat * 200)::INT AS cell_lat, floor(lon * 200)::INT AS cell_lon, count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS mean_speed, avg((speed < 4)::INT) AS slow_share
FROM reports
WHERE located AND speed >= 0 AND NOT stopped
GROUP BY ALL
