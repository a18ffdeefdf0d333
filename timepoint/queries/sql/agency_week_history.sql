-- uses: agency_days
SELECT agency, date, strftime(date, '%d %b') AS day_label,
       (row_number() OVER (PARTITION BY agency ORDER BY date DESC))::INT AS recency,
       total_trips, mean_delay, std_delay
FROM agency_days
WHERE date BETWEEN DATE '2024-03-02' AND DATE '2024-03-08'
