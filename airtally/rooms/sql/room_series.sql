-- uses: clean_readings
WITH roles AS (
    SELECT room_id, start_measurements, end_measurements, unnest(['co2', 'camera']) AS type,
           unnest([co2_device_uuid, camera_device_uuid]) AS device_id
    FROM rooms
)
SELECT room_id, measurement_id, device_id, type, datetime, reading
FROM clean_readings JOIN roles USING (type, device_id)
WHERE datetime BETWEEN start_measurements AND end_measurements
