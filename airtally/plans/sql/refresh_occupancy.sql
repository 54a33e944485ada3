-- uses: merge_new_messages, apply_room_changes
WITH measurements AS (SELECT * FROM merge_new_messages),
     rooms AS (SELECT * FROM apply_room_changes),
     room_networks AS (${room_networks}),
     sensor_series AS (${sensor_series}),
     serving_features AS (${serving_features})
SELECT live.*, room_name FROM (${live_occupancy}) live JOIN rooms USING (room_id)
