-- uses: collect_measurements
WITH measurements AS (SELECT * FROM collect_measurements),
     clean_readings AS (${clean_readings}),
     room_series AS (${room_series}),
     room_labels AS (${room_labels})
SELECT * FROM (${label_within_tolerance})
