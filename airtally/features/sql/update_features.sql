-- uses: merge_new_messages
WITH measurements AS (SELECT * FROM merge_new_messages), sensor_series AS (${sensor_series})
SELECT * FROM (${serving_features})
