-- uses: serving_features, room_networks
WITH cases AS (
    SELECT *, ${feature_vector} AS inputs FROM serving_features JOIN room_networks USING (room_id)
)
SELECT room_id, measurement_id, datetime,
       max(predicted) FILTER (model = 'room') AS predicted_occupancy_room_specific,
       max(predicted) FILTER (model = 'general') AS predicted_occupancy_general
FROM (${network_outputs})
GROUP BY room_id, measurement_id, datetime
