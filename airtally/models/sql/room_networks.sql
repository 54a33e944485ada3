SELECT room_id, 'room' AS model, layers, mean, scale FROM room_models
UNION ALL
SELECT unnest((SELECT list(room_id) FROM rooms)), 'general', layers, mean, scale FROM general_model
