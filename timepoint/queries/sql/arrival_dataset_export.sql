-- uses: archive_compaction, stop_entries, route_entries, trip_entries
SELECT agency, day, trip_id, stop_id, stop_sequence, route_id, vehicle_id,
       strftime(make_timestamp("timestamp" * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS observed_utc,
       timestamp_ts, arrival_time, delay_seconds, stop_name, stop_lat, stop_lon,
       route_short_name, trip_headsign
FROM archive_compaction
LEFT JOIN stop_entries USING (agency, stop_id)
LEFT JOIN route_entries USING (agency, route_id)
LEFT JOIN (SELECT agency, trip_id, trip_headsign FROM trip_entries) USING (agency, trip_id)
