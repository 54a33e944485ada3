SELECT read_at, 'iot/devices/co2/' || coalesce(device_id, 'None') AS topic, co2::VARCHAR AS payload
FROM sensor_reads
WHERE co2 != 0
