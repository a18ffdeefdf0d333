-- uses: archive_compaction
WITH riders AS (
    SELECT agency, stop_id, route_id AS from_route_id, to_route_id, "timestamp" AS arrived
    FROM archive_compaction
    JOIN (SELECT DISTINCT agency, stop_id, route_id AS to_route_id FROM archive_compaction)
        USING (agency, stop_id)
    WHERE route_id <> to_route_id
)
SELECT r.agency, r.stop_id, from_route_id, to_route_id, count(*) AS arrivals,
       count(*) FILTER (n."timestamp" - arrived <= 1800) AS connections,
       avg(n."timestamp" - arrived) FILTER (n."timestamp" - arrived <= 1800) AS mean_wait
FROM riders r
ASOF LEFT JOIN archive_compaction n
    ON n.agency = r.agency AND n.stop_id = r.stop_id AND n.route_id = to_route_id
   AND arrived + 60 <= n."timestamp"
GROUP BY r.agency, r.stop_id, from_route_id, to_route_id
