WITH gaps AS (
    SELECT *, epoch_us(datetime) - epoch_us(lag(datetime) OVER in_time) AS gap
    FROM measurements
    WHERE type IN ('co2', 'camera') AND datetime IS NOT NULL
    WINDOW in_time AS (PARTITION BY type, device_id ORDER BY datetime)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY type, device_id ORDER BY datetime)
              AS period
    FROM gaps
)
SELECT type, device_id, min(datetime) AS started_at, max(datetime) AS ended_at,
       count(*) AS measurements, max(gap) FILTER (gap > 300000000) / 1e6 AS outage_before_seconds
FROM numbered
GROUP BY type, device_id, period
