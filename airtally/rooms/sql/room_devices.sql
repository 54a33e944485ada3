-- uses: room_measurements
SELECT room_id, device_id, type, device_id || ' - ' || type AS label, count(*) AS measurements,
       min(measurement_id) AS first_measurement_id,
       row_number() OVER (PARTITION BY room_id ORDER BY min(measurement_id))::INTEGER AS position
FROM room_measurements
GROUP BY room_id, device_id, type
