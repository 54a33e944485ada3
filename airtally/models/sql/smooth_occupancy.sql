-- uses: occupancy_estimates
SELECT *, count(*) OVER recent AS window_rows, avg(estimate) OVER recent AS smoothed
FROM occupancy_estimates
WINDOW recent AS (
    PARTITION BY room_id ORDER BY datetime RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW
)
