-- uses: serving_features, room_networks
WITH deviations AS (
    SELECT datetime::DATE AS day, unnest(${feature_names}) AS feature,
           (unnest(${feature_vector}) - unnest(mean)) / unnest(scale) AS z
    FROM serving_features JOIN room_networks USING (room_id)
    WHERE model = 'general'
)
SELECT day, feature, count(*) AS row_count, avg(z) AS mean_z, sqrt(avg(z * z)) AS rms_z,
       count(*) FILTER (round(abs(z), 6) > 3) AS outliers
FROM deviations
GROUP BY day, feature
