SELECT change_id, room_id, coalesce(m3, 0) >= 0 AND coalesce(m2, 0) >= 0 AS sizes_ok,
       co2_active, camera_active, sizes_ok AND co2_active AND camera_active AS valid
FROM (
    SELECT DISTINCT *,
           EXISTS (FROM measurements WHERE type = 'co2' AND device_id = co2_device_uuid
                   AND datetime BETWEEN changed_at - INTERVAL 5 MINUTE AND changed_at) AS co2_active,
           EXISTS (FROM measurements WHERE type = 'camera' AND device_id = camera_device_uuid
                   AND datetime BETWEEN changed_at - INTERVAL 5 MINUTE AND changed_at) AS camera_active
    FROM room_changes
    WHERE change_kind IN ('add', 'update')
)
