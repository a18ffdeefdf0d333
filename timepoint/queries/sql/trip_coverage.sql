-- uses: archive_compaction, trip_entries
SELECT agency, day, route_id, count(*) AS scheduled, count(seen) AS observed,
       count(seen) / count(*) AS coverage
FROM trip_entries
JOIN (SELECT DISTINCT agency, day FROM archive_compaction) USING (agency)
LEFT JOIN (SELECT DISTINCT agency, day, trip_id, true AS seen FROM archive_compaction)
    USING (agency, day, trip_id)
WHERE route_id IS NOT NULL
GROUP BY agency, day, route_id
