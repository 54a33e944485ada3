SELECT type, device_id, max(datetime) AS last_seen,
       last_seen >= TIMESTAMP '2025-06-17 15:00:00' - INTERVAL 5 MINUTE AS active
FROM measurements
WHERE datetime IS NOT NULL
GROUP BY type, device_id
