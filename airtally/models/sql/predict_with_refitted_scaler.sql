-- uses: serving_features, room_networks
WITH vectors AS (
    SELECT room_id, measurement_id, datetime, ${feature_vector} AS inputs FROM serving_features
), per_feature AS (
    SELECT room_id, feature, if(min(x) = max(x), min(x), avg(x)) AS mean,
           if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (SELECT room_id, unnest(inputs) AS x, unnest(range(11)) AS feature FROM vectors)
    GROUP BY room_id, feature
), scaling AS (
    SELECT room_id, list(mean ORDER BY feature) AS mean, list(scale ORDER BY feature) AS scale
    FROM per_feature GROUP BY room_id
), cases AS (
    SELECT *
    FROM vectors
    JOIN scaling USING (room_id)
    JOIN (SELECT room_id, model, layers FROM room_networks) USING (room_id)
)
SELECT room_id, measurement_id, datetime,
       max(predicted) FILTER (model = 'room') AS predicted_occupancy_room_specific,
       max(predicted) FILTER (model = 'general') AS predicted_occupancy_general
FROM (${network_outputs})
GROUP BY room_id, measurement_id, datetime
