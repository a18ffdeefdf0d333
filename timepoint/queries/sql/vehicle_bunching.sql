-- uses: archive_compaction
SELECT agency, day, trip_id, stop_id, stop_sequence, route_id, direction_id,
       lag(trip_id) OVER queue AS leader_trip_id, "timestamp" - lag("timestamp") OVER queue AS actual_gap,
       abs(due - lag(due) OVER queue) AS scheduled_gap, lag(due) OVER queue > due AS overtaken
FROM (SELECT *, "timestamp" - delay_seconds AS due FROM archive_compaction)
WHERE route_id IS NOT NULL AND direction_id IS NOT NULL AND due IS NOT NULL
WINDOW queue AS (
    PARTITION BY agency, route_id, direction_id, stop_id ORDER BY "timestamp", trip_id, stop_sequence, day)
QUALIFY leader_trip_id <> trip_id AND scheduled_gap <= 3600 AND actual_gap < scheduled_gap / 4
