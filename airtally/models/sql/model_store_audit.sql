-- uses: room_training_sets
SELECT room_id, saved_at, count(datetime) AS labelled_rows,
       count(datetime) FILTER (saved_at IS NULL OR datetime > saved_at) AS new_rows,
       CASE WHEN is_room IS NULL THEN 'orphan' WHEN saved_at IS NULL THEN 'missing'
            WHEN new_rows > 0 THEN 'stale' ELSE 'current' END AS status
FROM (SELECT room_id, true AS is_room FROM rooms)
FULL JOIN room_models USING (room_id)
LEFT JOIN room_training_sets USING (room_id)
GROUP BY room_id, saved_at, is_room
