-- uses: stop_delay_outliers, stop_entries
SELECT city, agency, stop_id, w.mean_delay, total_trips, stop_name, stop_lat, stop_lon,
       coalesce(w.mean_delay / nullif(max(abs(w.mean_delay)) OVER (PARTITION BY agency), 0), 0) AS norm_delay,
       0.5 + norm_delay / 2 AS scaled_delay
FROM stop_weeks w
JOIN stop_delay_outliers USING (agency, stop_id)
JOIN agencies USING (agency)
LEFT JOIN stop_entries USING (agency, stop_id)
WHERE verdict = 'inside'
