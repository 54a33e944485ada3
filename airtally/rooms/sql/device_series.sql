-- uses: room_measurements, json_texts
SELECT room_id, measurement_id, device_id, type, datetime,
       if(type = 'camera', unwrapped_number, number) AS reading
FROM room_measurements JOIN json_texts ON text = value
WHERE reading IS NOT NULL
