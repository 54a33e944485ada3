-- uses: room_labels
WITH series AS (
    SELECT *, room_id AS series_id, (datetime, measurement_id) AS place
    FROM room_labels WHERE camera_value IS NOT NULL
)
SELECT room_id, measurement_id, datetime, co2_value, m3, m2, COLUMNS('^co2_change'), camera_value
FROM (${co2_changes})
