-- uses: people_per_frame
WITH reads AS (
    SELECT row_number() OVER () AS read_no, * FROM sensor_reads WHERE co2 != 0
), unlabelled AS (
    SELECT read_no, room_id, read_at AS datetime, co2::DOUBLE AS co2_value, m3, m2,
           camera_device_uuid AS camera
    FROM reads JOIN rooms ON coalesce(device_id, 'None') = co2_device_uuid
    WHERE read_at BETWEEN start_measurements AND end_measurements
    QUALIFY room_id = min(room_id) OVER (PARTITION BY read_no)
), counts AS (
    SELECT frame_id AS measurement_id, captured_at AS datetime, people::DOUBLE AS reading,
           coalesce(device_id, 'None') AS camera
    FROM people_per_frame
), series AS (
    SELECT *, room_id AS series_id, (datetime, co2_value, read_no) AS place
    FROM (${nearest_labels})
    WHERE camera_value IS NOT NULL
)
SELECT room_id, datetime, co2_value, m3, m2, COLUMNS('^co2_change'), camera_value
FROM (${co2_changes})
