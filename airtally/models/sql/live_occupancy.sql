-- uses: serving_features, room_networks
WITH latest AS (
    SELECT room_id, datetime AS latest_at, co2_value AS latest_co2 FROM sensor_series
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY datetime DESC, measurement_id DESC) = 1
), newest AS (
    SELECT * FROM serving_features
    QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY datetime DESC, measurement_id DESC) = 1
), cases AS (
    SELECT *, ${feature_vector} AS inputs FROM newest JOIN room_networks USING (room_id)
)
SELECT room_id, latest_at, latest_co2, datetime AS features_at,
       max(predicted) FILTER (model = 'room') AS predicted_occupancy_room_specific,
       max(predicted) FILTER (model = 'general') AS predicted_occupancy_general
FROM latest LEFT JOIN (${network_outputs}) USING (room_id)
GROUP BY room_id, latest_at, latest_co2, datetime
