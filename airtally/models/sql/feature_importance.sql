-- uses: training_set, room_networks
WITH masks AS (
    SELECT room_id, camera_value, ${feature_vector} AS given, unnest(range(12)) AS hidden
    FROM training_set
), cases AS (
    SELECT *, list_transform(given, lambda x, i: if(i = hidden, mean[i], x)) AS inputs
    FROM masks JOIN room_networks USING (room_id)
    WHERE model = 'general'
), errors AS (
    SELECT hidden, avg((predicted - camera_value) ^ 2) AS mse FROM (${network_outputs}) GROUP BY hidden
)
SELECT (${feature_names})[hidden] AS feature, arg_min(mse, hidden) OVER () AS baseline_mse,
       mse AS masked_mse
FROM errors
QUALIFY hidden > 0
