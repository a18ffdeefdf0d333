-- uses: delay_backfill, timetable_time_fill
WITH anchors AS (
    SELECT * FROM delay_backfill
    WHERE delay_seconds IS NOT NULL AND "timestamp" BETWEEN 1710165600 - 900 AND 1710165600
    QUALIFY row_number() OVER (
        PARTITION BY agency, trip_id ORDER BY "timestamp" DESC, stop_sequence DESC, stop_id DESC) = 1
)
SELECT agency, trip_id, ahead.stop_sequence, ahead.stop_id, a.stop_sequence AS anchor_sequence,
       delay_seconds AS current_delay,
       "timestamp" + ahead.arrival_seconds - here.arrival_seconds AS estimated_at
FROM anchors a
JOIN timetable_time_fill here USING (agency, trip_id)
JOIN timetable_time_fill ahead USING (agency, trip_id)
WHERE here.stop_sequence = a.stop_sequence AND ahead.stop_sequence > a.stop_sequence
  AND ahead.arrival_seconds IS NOT NULL
