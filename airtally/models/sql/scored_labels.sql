-- uses: room_training_sets, room_networks
WITH cases AS (
    SELECT *, ${feature_vector} AS inputs FROM room_training_sets JOIN room_networks USING (room_id)
)
SELECT room_id, model, measurement_id, datetime, camera_value AS actual, predicted,
       predicted - camera_value AS error
FROM (${network_outputs})
