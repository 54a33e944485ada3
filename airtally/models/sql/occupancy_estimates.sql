-- uses: predict_occupancy
SELECT room_id, measurement_id, datetime,
       coalesce(predicted_occupancy_room_specific, predicted_occupancy_general) AS estimate
FROM predict_occupancy
