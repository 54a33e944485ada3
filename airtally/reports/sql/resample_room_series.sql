-- uses: room_series
WITH offers AS MATERIALIZED (
    SELECT room_id, type, datetime, measurement_id, reading, end_measurements,
           time_bucket(INTERVAL 10 SECOND, datetime) + to_seconds(later) AS grid_at
    FROM (SELECT *, unnest(range(0, 320, 10)) AS later FROM room_series) JOIN rooms USING (room_id)
), newest AS (
    SELECT * FROM offers
    WHERE grid_at BETWEEN datetime AND least(datetime + INTERVAL 5 MINUTE, end_measurements)
    WINDOW newest_first AS (PARTITION BY room_id, type, grid_at ORDER BY datetime DESC, measurement_id DESC)
    QUALIFY row_number() OVER newest_first = 1
)
SELECT room_id, grid_at, max(reading) FILTER (type = 'co2') AS co2_value,
       max(reading) FILTER (type = 'camera') AS camera_value
FROM newest
GROUP BY room_id, grid_at
