-- uses: timetable_time_fill
SELECT agency, stop_id,
       row_number() OVER (PARTITION BY agency ORDER BY count(DISTINCT trip_id) DESC, stop_id)
           <= ceil(count(*) OVER (PARTITION BY agency) / 100) AS hub
FROM timetable_time_fill
GROUP BY agency, stop_id
