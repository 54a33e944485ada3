-- uses: collect_measurements
WITH measurements AS (SELECT * FROM collect_measurements), sensor_series AS (${sensor_series})
SELECT * FROM (${serving_features})
