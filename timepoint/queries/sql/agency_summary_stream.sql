-- uses: agency_days
SELECT * FROM agency_days
