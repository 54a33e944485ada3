SELECT DISTINCT *,
       CASE WHEN room_id IS NULL THEN 'no_room_id'
            WHEN change_kind NOT IN ('add', 'update', 'delete') THEN 'unknown_kind'
            WHEN change_kind != 'delete' AND (m3 < 0 OR m2 < 0) THEN 'negative_size' END AS reason
FROM room_changes
WHERE reason IS NOT NULL
