-- uses: room_series
WITH minutes AS (
    SELECT room_id, type, date_trunc('minute', datetime) AS minute,
           if(min(reading) = max(reading), min(reading), avg(reading)) AS mean
    FROM room_series
    GROUP BY room_id, type, minute
), paired AS (
    SELECT seen.room_id, lag_minutes, count(*) AS pairs, corr(seen.mean, air.mean) AS pearson,
           min(seen.mean) < max(seen.mean) AND min(air.mean) < max(air.mean) AS both_vary
    FROM (SELECT *, unnest(range(16))::INTEGER AS lag_minutes FROM minutes WHERE type = 'camera') seen
    JOIN minutes air ON air.room_id = seen.room_id AND air.minute = seen.minute + to_minutes(lag_minutes)
    WHERE air.type = 'co2'
    GROUP BY seen.room_id, lag_minutes
)
SELECT room_id, lag_minutes, pairs,
       CASE WHEN pairs >= 3 AND both_vary THEN if(abs(pearson) < 1e-9, 0, pearson) END AS correlation
FROM paired
