-- uses: summary_backfill
SELECT s.*
FROM summary_backfill s JOIN agencies USING (agency)
WHERE date = (TIMESTAMPTZ '2024-03-08 09:00:00+00' AT TIME ZONE timezone)::DATE - 1
