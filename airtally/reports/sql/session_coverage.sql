-- uses: room_series
WITH roles AS (
    SELECT room_id, unnest(['co2', 'camera']) AS type, start_measurements, end_measurements FROM rooms
), marks AS (
    SELECT room_id, type, datetime, true AS is_reading FROM room_series
    UNION ALL
    SELECT room_id, type, unnest([start_measurements, end_measurements]), false
    FROM roles WHERE start_measurements <= end_measurements
), gaps AS (
    SELECT *, epoch_us(datetime) - epoch_us(lag(datetime) OVER in_time) AS gap
    FROM marks
    WINDOW in_time AS (PARTITION BY room_id, type ORDER BY datetime)
)
SELECT room_id, type, count(*) FILTER (is_reading) AS readings, sum(gap) / 1e6 AS session_seconds,
       max(gap) / 1e6 AS longest_gap_seconds,
       sum(gap * (gap > 300000000)::INTEGER) / 1e6 AS silent_seconds
FROM roles LEFT JOIN gaps USING (room_id, type)
GROUP BY room_id, type
