-- uses: stop_entries
SELECT agency, a.stop_id AS stop_a, b.stop_id AS stop_b,
       2 * 6371000 * asin(sqrt(least(1, abs(pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
           + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
           * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2))))) AS distance_m
FROM stop_entries a JOIN stop_entries b USING (agency)
WHERE a.located AND b.located AND a.stop_id < b.stop_id AND distance_m <= 400
