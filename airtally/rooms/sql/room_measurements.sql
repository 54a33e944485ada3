-- uses: booked_devices
SELECT room_id, measurement_id, device_id, type, value, datetime,
       row_number() OVER (PARTITION BY room_id ORDER BY datetime, measurement_id) AS position
FROM measurements JOIN booked_devices USING (device_id)
WHERE datetime BETWEEN start_measurements AND end_measurements
