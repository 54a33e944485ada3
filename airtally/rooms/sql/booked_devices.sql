SELECT DISTINCT *
FROM (
    SELECT room_id, start_measurements, end_measurements,
           unnest([co2_device_uuid, camera_device_uuid]) AS device_id
    FROM rooms
)
WHERE device_id IS NOT NULL
