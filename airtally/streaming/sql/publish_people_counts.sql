-- uses: people_per_frame
SELECT frame_id, captured_at, 'iot/devices/camera/' || coalesce(device_id, 'None') AS topic,
       people::VARCHAR AS payload
FROM people_per_frame
