-- uses: clean_readings
WITH covered AS (
    SELECT measurement_id, datetime, min(room_id) AS room_id, count(*) AS covering_rooms
    FROM clean_readings JOIN rooms ON datetime BETWEEN start_measurements AND end_measurements
    WHERE type = 'co2'
    GROUP BY measurement_id, datetime
)
SELECT measurement_id, datetime, room_id, room_name, m3, m2, covering_rooms
FROM covered JOIN rooms USING (room_id)
