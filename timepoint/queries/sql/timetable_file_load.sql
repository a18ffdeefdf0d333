-- uses: file_records
SELECT agency, release_id, cell['trip_id'] AS trip_id, cell['stop_id'] AS stop_id,
       try_cast(regexp_extract(cell['stop_sequence'], '^ *([0-9]{1,9}) *$', 1) AS INT) AS stop_sequence,
       cell['arrival_time'] AS arrival_time,
       trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL AS usable
FROM file_records
WHERE file_name = 'stop_times.txt'
