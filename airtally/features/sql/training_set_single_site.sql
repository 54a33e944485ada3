-- uses: assign_room_by_time
WITH unlabelled AS (
    SELECT assigned.*, reading AS co2_value, 'any' AS camera
    FROM assign_room_by_time assigned JOIN clean_readings USING (measurement_id)
), counts AS (
    SELECT measurement_id, datetime, unwrapped_number AS reading, 'any' AS camera
    FROM measurements JOIN json_texts ON text = value
    WHERE type = 'camera' AND kind = 'OBJECT' AND datetime IS NOT NULL AND reading IS NOT NULL
), series AS (
    SELECT *, 0 AS series_id, (datetime, measurement_id) AS place
    FROM (${nearest_labels})
    WHERE camera_value IS NOT NULL
)
SELECT measurement_id, room_id, datetime, co2_value, m3, m2, COLUMNS('^co2_change'), camera_value
FROM (${co2_changes})
