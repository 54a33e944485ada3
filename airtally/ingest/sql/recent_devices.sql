SELECT DISTINCT type, device_id
FROM measurements
WHERE type IN ('co2', 'camera') AND datetime >= TIMESTAMP '2025-06-17 15:00:00' - INTERVAL 5 MINUTE
