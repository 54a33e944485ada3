-- uses: merge_new_messages
-- A store that is archived when it is started, and again after it has taken in the messages.
WITH runs (as_of, has_messages) AS (
    VALUES (TIMESTAMP '2025-06-17 15:00:00', false), (TIMESTAMP '2025-07-05 00:00:00', true)
), old AS (
    SELECT *, as_of - INTERVAL 7 DAY AS cut_off
    FROM merge_new_messages, runs
    WHERE datetime < cut_off AND (has_messages OR measurement_id IN (SELECT measurement_id FROM measurements))
), moves AS (
    SELECT measurement_id, min(as_of) AS archived_at
    FROM old
    ANTI JOIN (SELECT *, unnest([co2_device_uuid, camera_device_uuid]) AS device FROM rooms)
      ON device = device_id AND datetime BETWEEN start_measurements AND end_measurements
     AND end_measurements >= cut_off
    GROUP BY measurement_id
)
SELECT * FROM merge_new_messages LEFT JOIN moves USING (measurement_id)
