-- uses: training_set
SELECT 'measurements' AS stage, count(*) AS row_count FROM measurements
UNION ALL SELECT 'rooms', count(*) FROM rooms
UNION ALL SELECT 'co2_stored', count(*) FROM measurements WHERE type = 'co2'
UNION ALL SELECT 'camera_stored', count(*) FROM measurements WHERE type = 'camera'
UNION ALL SELECT 'co2_clean', count(*) FROM clean_readings WHERE type = 'co2'
UNION ALL SELECT 'camera_clean', count(*) FROM clean_readings WHERE type = 'camera'
UNION ALL SELECT 'in_room', count(*) FROM first_room_labels
UNION ALL SELECT 'labelled', count(camera_value) FROM first_room_labels
UNION ALL SELECT 'complete', count(*) FROM training_set
