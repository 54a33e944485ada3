SELECT room_id, m3, m2, frame_id, count(*) OVER (PARTITION BY room_id) AS frame_total
FROM frames JOIN rooms ON device_id = camera_device_uuid
WHERE captured_at BETWEEN start_measurements AND end_measurements
