-- uses: room_series
SELECT type, device_id, datetime::DATE AS day, count(*) AS readings,
       min(datetime) AS first_at, max(datetime) AS last_at
FROM clean_readings ANTI JOIN room_series USING (measurement_id)
GROUP BY type, device_id, day
