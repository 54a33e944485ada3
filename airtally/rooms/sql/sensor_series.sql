-- uses: json_texts
SELECT room_id, measurement_id, datetime, number AS co2_value, m3, m2
FROM measurements
JOIN json_texts ON text = value
JOIN rooms ON device_id = co2_device_uuid
WHERE number IS NOT NULL AND datetime BETWEEN start_measurements AND end_measurements
