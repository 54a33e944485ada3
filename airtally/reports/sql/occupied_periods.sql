-- uses: room_series
WITH marked AS (
    SELECT *, (lag(reading) OVER in_time > 0
               AND datetime <= lag(datetime) OVER in_time + INTERVAL 5 MINUTE) IS NOT TRUE AS begins
    FROM room_series
    WHERE type = 'camera'
    WINDOW in_time AS (PARTITION BY room_id ORDER BY datetime, measurement_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY room_id ORDER BY datetime, measurement_id)
              AS period_no
    FROM marked
    WHERE reading > 0
)
SELECT room_id, period_no, min(datetime) AS started_at, max(datetime) AS ended_at,
       count(*) AS readings, avg(reading) AS mean_people, max(reading) AS max_people
FROM numbered
GROUP BY room_id, period_no
