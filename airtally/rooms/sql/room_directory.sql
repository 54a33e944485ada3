SELECT room_id, room_id || ' - ' || coalesce(room_name, '') AS label,
       start_measurements::DATE AS start_date, strftime(start_measurements, '%H:%M:%S') AS start_time,
       end_measurements::DATE AS end_date, strftime(end_measurements, '%H:%M:%S') AS end_time
FROM rooms
