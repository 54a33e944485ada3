-- uses: occupancy_estimates
WITH counted_once AS (
    SELECT * FROM occupancy_estimates QUALIFY room_id = min(room_id) OVER (PARTITION BY measurement_id)
), levels AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, datetime) AS window_start, greatest(avg(estimate), 0) AS level
    FROM counted_once
    GROUP BY window_start, room_id
)
SELECT window_start, count(*) AS rooms_measured, sum(level) AS people, max(level) AS fullest_room_people
FROM levels
GROUP BY window_start
