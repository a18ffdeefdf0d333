-- uses: stop_delay_heatmap
SELECT agency, side,
       (row_number() OVER (
           PARTITION BY agency, side ORDER BY if(side = 'top', -mean_delay, mean_delay), stop_id
       ))::INT AS rank,
       stop_id, mean_delay, total_trips, stop_name, stop_lat, stop_lon
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM stop_delay_heatmap)
QUALIFY rank <= 5
