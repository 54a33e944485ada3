-- uses: room_history
SELECT * EXCLUDE (version, opened_by, closed_by, valid_from, valid_to)
FROM room_history
WHERE closed_by IS NULL
