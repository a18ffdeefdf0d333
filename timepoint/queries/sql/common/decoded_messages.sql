-- Every message with its agency, if any, and the fifteen ping columns.
SELECT topic, "partition", "offset", logged_at, agency, timezone, octet_length(value)::INT AS value_bytes,
       j ->> '$.id' AS entity_id,
       j ->> '$.vehicle.trip.tripId' AS trip_id,
       j ->> '$.vehicle.trip.routeId' AS route_id,
       j ->> '$.vehicle.trip.directionId' AS direction_id,
       try_cast((j -> '$.vehicle.position.latitude')::VARCHAR AS DOUBLE) AS lat,
       try_cast((j -> '$.vehicle.position.longitude')::VARCHAR AS DOUBLE) AS lon,
       try_cast((j -> '$.vehicle.position.bearing')::VARCHAR AS DOUBLE) AS bearing,
       try_cast((j -> '$.vehicle.position.odometer')::VARCHAR AS DOUBLE) AS odometer,
       try_cast((j -> '$.vehicle.position.speed')::VARCHAR AS DOUBLE) AS speed,
       CASE WHEN regexp_full_match(j ->> '$.vehicle.timestamp', '[0-9]{1,10}')
            THEN try_cast(j ->> '$.vehicle.timestamp' AS BIGINT) END AS "timestamp",
       j ->> '$.vehicle.stopId' AS stop_id,
       j ->> '$.vehicle.currentStatus' AS current_status,
       CASE WHEN json_type(j, '$.vehicle.currentStopSequence') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> '$.vehicle.currentStopSequence' AS INT) END AS current_stop_sequence,
       j ->> '$.vehicle.vehicle.id' AS vehicle_id,
       j ->> '$.vehicle.vehicle.label' AS label
FROM (SELECT *, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS j FROM position_log)
LEFT JOIN agencies USING (topic)
