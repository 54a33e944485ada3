-- uses: booked_devices
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.device_id, b.device_id AS neighbour
    FROM booked_devices a JOIN booked_devices b USING (room_id)
), reached(device_id, from_room) AS (
    SELECT device_id, min(room_id) FROM booked_devices GROUP BY device_id
    UNION
    SELECT neighbour, from_room FROM reached JOIN neighbours USING (device_id)
), members AS (
    SELECT room_id, coalesce(min(lowest), room_id) AS group_id
    FROM rooms
    LEFT JOIN booked_devices USING (room_id)
    LEFT JOIN (SELECT device_id, min(from_room) AS lowest FROM reached GROUP BY device_id) USING (device_id)
    GROUP BY room_id
), sizes AS (
    SELECT group_id, count(DISTINCT room_id) AS group_rooms, count(DISTINCT device_id) AS group_devices
    FROM members LEFT JOIN booked_devices USING (room_id)
    GROUP BY group_id
)
SELECT room_id, group_id, group_rooms, group_devices FROM members JOIN sizes USING (group_id)
