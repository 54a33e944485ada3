-- uses: room_labels
SELECT * FROM room_labels QUALIFY room_id = min(room_id) OVER (PARTITION BY measurement_id)
