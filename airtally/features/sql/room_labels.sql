-- uses: room_series
WITH unlabelled AS (
    SELECT room_id, measurement_id, datetime, reading AS co2_value, m3, m2,
           camera_device_uuid AS camera
    FROM room_series JOIN rooms USING (room_id)
    WHERE type = 'co2'
), counts AS (
    SELECT *, device_id AS camera FROM clean_readings WHERE type = 'camera'
)
SELECT * FROM (${nearest_labels})
