-- Each measured arrival with the one before it on its trip.
-- uses: archive_compaction
SELECT *, row_number() OVER along AS place,
       "timestamp" - lag("timestamp") OVER along AS seconds,
       lag(stop_id) OVER along AS from_stop_id,
       lag(stop_sequence) OVER along AS from_sequence,
       lag(delay_seconds) OVER along AS previous_delay
FROM archive_compaction
WHERE delay_seconds IS NOT NULL
WINDOW along AS (PARTITION BY agency, trip_id ORDER BY "timestamp", stop_sequence, stop_id, day)
