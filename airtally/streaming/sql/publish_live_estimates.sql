-- uses: collect_measurements, room_networks
WITH measurements AS (SELECT * FROM collect_measurements), sensor_series AS (${sensor_series}),
on_time AS (
    SELECT * FROM sensor_series
    QUALIFY datetime = max(datetime) OVER (PARTITION BY room_id ORDER BY measurement_id)
), known_on_arrival AS (
    -- Each such reading with its own value and the 90 before it, among those that had arrived by then.
    SELECT own.*, max_by(other.co2_value, (other.datetime, other.measurement_id), 91) AS newest_first
    FROM on_time AS own
    JOIN sensor_series AS other ON other.room_id = own.room_id AND other.measurement_id <= own.measurement_id
    GROUP BY ALL
), serving_features AS (
    SELECT * EXCLUDE (newest_first),
           co2_value - newest_first[4] AS co2_change_30s,
           co2_value - newest_first[7] AS co2_change_60s,
           co2_value - newest_first[31] AS co2_change_300s,
           co2_value - newest_first[91] AS co2_change_900s,
           co2_change_30s / nullif(newest_first[4], 0) AS co2_change_30s_rel,
           co2_change_60s / nullif(newest_first[7], 0) AS co2_change_60s_rel,
           co2_change_300s / nullif(newest_first[31], 0) AS co2_change_300s_rel,
           co2_change_900s / nullif(newest_first[91], 0) AS co2_change_900s_rel
    FROM known_on_arrival
    WHERE m3 + m2 + co2_change_30s_rel + co2_change_60s_rel + co2_change_300s_rel
          + co2_change_900s_rel IS NOT NULL
)
SELECT room_id, measurement_id, datetime, co2_value,
       predicted_occupancy_room_specific, predicted_occupancy_general
FROM on_time LEFT JOIN (${predict_occupancy}) USING (room_id, measurement_id, datetime)
