-- uses: json_texts
SELECT measurement_id, device_id, type, datetime,
       if(type = 'camera', unwrapped_number, number) AS reading
FROM measurements JOIN json_texts ON text = value
WHERE type IN ('co2', 'camera') AND datetime IS NOT NULL AND reading IS NOT NULL
