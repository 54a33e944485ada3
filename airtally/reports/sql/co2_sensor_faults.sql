-- uses: clean_readings
WITH ordered AS (
    SELECT *, median(reading) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median,
           row_number() OVER in_time - row_number() OVER among_equals AS run
    FROM clean_readings
    WHERE type = 'co2'
    WINDOW in_time AS (PARTITION BY device_id ORDER BY datetime, measurement_id),
           among_equals AS (PARTITION BY device_id, reading ORDER BY datetime, measurement_id)
)
SELECT measurement_id, device_id, datetime, reading, local_median,
       abs(reading - local_median) > 200 AS spike,
       count(*) OVER (PARTITION BY device_id, reading, run) >= 30 AS stuck
FROM ordered
QUALIFY spike OR stuck
