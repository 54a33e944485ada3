-- uses: clean_readings
WITH ordered AS (
    SELECT type, device_id, datetime::DATE AS day, datetime,
           measurement_id NOT IN (SELECT measurement_id FROM clean_readings) AS unusable,
           lag(datetime) OVER (PARTITION BY type, device_id, day ORDER BY datetime) AS previous,
           max(datetime) OVER (PARTITION BY type, device_id, day ORDER BY measurement_id) AS newest
    FROM measurements
    WHERE type IN ('co2', 'camera') AND datetime IS NOT NULL
)
SELECT type, device_id, day, count(*) AS stored_rows, count(*) FILTER (unusable) AS unusable_rows,
       count(*) - count(DISTINCT datetime) AS repeated_times,
       count(*) FILTER (datetime < newest) AS late_rows,
       max(epoch_us(datetime) - epoch_us(previous)) / 1e6 AS longest_gap_seconds
FROM ordered
GROUP BY type, device_id, day
