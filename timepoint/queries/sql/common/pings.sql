-- uses: decoded_messages
SELECT *, coalesce(current_status IN ('1', 'STOPPED_AT'), false) AS stopped,
       coalesce(abs(lat) <= 90 AND abs(lon) <= 180
           AND (lat <> 0 OR lon <> 0), false) AS located,
       to_timestamp("timestamp") AT TIME ZONE timezone AS local_time
FROM decoded_messages
WHERE agency IS NOT NULL
