-- uses: split_train_test
WITH cells AS (
    SELECT measurement_id, subset, camera_value, unnest(${feature_vector}) AS x,
           unnest(range(11)) AS feature
    FROM training_set JOIN split_train_test USING (measurement_id)
), scaling AS (
    SELECT feature, if(min(x) = max(x), min(x), avg(x)) AS mean,
           if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM cells WHERE subset = 'train'
    GROUP BY feature
), scaled AS (
    SELECT measurement_id, subset, camera_value, list((x - mean) / scale ORDER BY feature) AS z
    FROM cells JOIN scaling USING (feature)
    GROUP BY measurement_id, subset, camera_value
)
SELECT measurement_id, subset, z[1] AS co2_value, z[2] AS m3, z[3] AS m2,
       z[4] AS co2_change_30s, z[5] AS co2_change_60s, z[6] AS co2_change_300s,
       z[7] AS co2_change_900s, z[8] AS co2_change_30s_rel, z[9] AS co2_change_60s_rel,
       z[10] AS co2_change_300s_rel, z[11] AS co2_change_900s_rel, camera_value
FROM scaled
