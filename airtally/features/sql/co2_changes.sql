-- The complete feature rows of a relation `series`, ordered by `place` within `series_id`.
SELECT *,
       co2_value - lag(co2_value, 3) OVER earlier AS co2_change_30s,
       co2_value - lag(co2_value, 6) OVER earlier AS co2_change_60s,
       co2_value - lag(co2_value, 30) OVER earlier AS co2_change_300s,
       co2_value - lag(co2_value, 90) OVER earlier AS co2_change_900s,
       co2_change_30s / nullif(lag(co2_value, 3) OVER earlier, 0) AS co2_change_30s_rel,
       co2_change_60s / nullif(lag(co2_value, 6) OVER earlier, 0) AS co2_change_60s_rel,
       co2_change_300s / nullif(lag(co2_value, 30) OVER earlier, 0) AS co2_change_300s_rel,
       co2_change_900s / nullif(lag(co2_value, 90) OVER earlier, 0) AS co2_change_900s_rel
FROM series
WINDOW earlier AS (PARTITION BY series_id ORDER BY place)
QUALIFY m3 + m2 + co2_change_30s_rel + co2_change_60s_rel + co2_change_300s_rel
        + co2_change_900s_rel IS NOT NULL
