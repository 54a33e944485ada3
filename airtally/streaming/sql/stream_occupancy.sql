-- uses: collect_measurements, room_networks
WITH measurements AS (SELECT * FROM collect_measurements),
     sensor_series AS (${sensor_series}),
     serving_features AS (${serving_features})
SELECT * FROM (${live_occupancy})
