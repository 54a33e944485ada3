-- uses: refresh_occupancy, room_history
SELECT room_id, room_history.room_name, opened_by AS change_id, saved_at AS model_saved_at,
       live.* EXCLUDE (room_id, room_name)
FROM room_history LEFT JOIN room_models USING (room_id) LEFT JOIN refresh_occupancy live USING (room_id)
WHERE closed_by IS NULL
