WITH RECURSIVE applicable AS (
    SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY change_id) AS step,
           '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS clock,
           if(change_kind = 'add', changed_at, NULL) AS added_at
    FROM (SELECT DISTINCT * FROM room_changes)
    WHERE room_id IS NOT NULL
      AND (change_kind = 'delete'
           OR change_kind IN ('add', 'update') AND coalesce(m3, 0) >= 0 AND coalesce(m2, 0) >= 0)
), replayed(room_id, step, is_present, took_effect) AS (
    SELECT DISTINCT room_id, 0::BIGINT, room_id IN (SELECT room_id FROM rooms), false FROM applicable
    UNION ALL
    SELECT next.room_id, next.step,
           CASE change_kind WHEN 'add' THEN true WHEN 'delete' THEN false ELSE is_present END,
           if(change_kind = 'add', NOT is_present, is_present)
    FROM replayed JOIN applicable next ON next.room_id = replayed.room_id AND next.step = replayed.step + 1
), effective AS (
    SELECT *, 0 AS step, 'add' AS change_kind FROM rooms
    UNION ALL BY NAME
    SELECT room_id, step, change_id, changed_at, change_kind,
           room_name, co2_device_uuid, camera_device_uuid, m3, m2,
           coalesce(start_date + if(regexp_full_match(start_time, clock), start_time, NULL)::TIME,
                    added_at) AS start_measurements,
           coalesce(end_date + if(regexp_full_match(end_time, clock), end_time, NULL)::TIME,
                    added_at + INTERVAL 1 DAY) AS end_measurements
    FROM applicable JOIN replayed USING (room_id, step)
    WHERE took_effect
)
SELECT room_id, (count(*) FILTER (change_kind != 'delete') OVER so_far)::INTEGER AS version,
       room_name, co2_device_uuid, camera_device_uuid, m3, m2, start_measurements, end_measurements,
       change_id AS opened_by, lead(change_id) OVER so_far AS closed_by,
       changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to
FROM effective
WINDOW so_far AS (PARTITION BY room_id ORDER BY step)
QUALIFY change_kind != 'delete'
