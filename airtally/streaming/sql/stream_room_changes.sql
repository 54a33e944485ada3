-- uses: apply_room_changes
SELECT * FROM apply_room_changes
