SELECT frame_id, device_id, captured_at, count(*) FILTER (class_name = 'person') AS people
FROM frames LEFT JOIN detections USING (frame_id) LEFT JOIN classes USING (class_id)
GROUP BY frame_id, device_id, captured_at
