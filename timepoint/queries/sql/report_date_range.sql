SELECT agency, min(day)::VARCHAR AS oldest_date, count(DISTINCT day) AS days,
       clock::DATE - if(hour(clock) >= 3, 1, 2) AS newest_date
FROM (SELECT agency, TIMESTAMPTZ '2024-03-09 09:00:00+00' AT TIME ZONE timezone AS clock FROM agencies)
LEFT JOIN (SELECT * FROM delay_archive WHERE "timestamp" IS NOT NULL) USING (agency)
GROUP BY agency, clock
