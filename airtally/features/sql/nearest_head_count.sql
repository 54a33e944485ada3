-- uses: clean_readings
WITH unlabelled AS (
    SELECT measurement_id, datetime, reading AS co2_value, 'any' AS camera
    FROM clean_readings WHERE type = 'co2'
), counts AS (
    SELECT *, 'any' AS camera FROM clean_readings WHERE type = 'camera'
)
SELECT * FROM (${nearest_labels})
