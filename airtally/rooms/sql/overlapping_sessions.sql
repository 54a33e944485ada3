-- uses: booked_devices
WITH proper AS (SELECT * FROM booked_devices WHERE start_measurements <= end_measurements)
SELECT a.room_id AS room_a, b.room_id AS room_b, device_id,
       greatest(a.start_measurements, b.start_measurements) AS overlap_start,
       least(a.end_measurements, b.end_measurements) AS overlap_end
FROM proper a JOIN proper b USING (device_id)
WHERE room_a < room_b AND overlap_start <= overlap_end
