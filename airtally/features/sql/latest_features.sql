-- uses: serving_features
SELECT * FROM serving_features
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY datetime DESC, measurement_id DESC) = 1
