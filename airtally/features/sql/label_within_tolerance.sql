-- uses: room_labels
SELECT room_id, measurement_id, datetime, co2_value,
       if(is_close, camera_measurement_id, NULL) AS camera_measurement_id,
       if(is_close, camera_at, NULL) AS camera_at,
       if(is_close, camera_value, NULL) AS camera_value
FROM (SELECT *, abs(epoch_us(camera_at) - epoch_us(datetime)) <= 30000000 AS is_close FROM room_labels)
