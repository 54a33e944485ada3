-- uses: room_measurements
SELECT * FROM room_measurements WHERE position <= 5
