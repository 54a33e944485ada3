-- uses: scored_labels
SELECT room_id, count(*) FILTER (model = 'general') AS labelled_rows,
       avg(error * error) FILTER (model = 'room') AS mse_room,
       avg(error * error) FILTER (model = 'general') AS mse_general,
       avg(error) FILTER (model = 'room') AS bias_room,
       avg(error) FILTER (model = 'general') AS bias_general,
       if(mse_room < mse_general, 'room', 'general') AS better_model
FROM scored_labels
GROUP BY room_id
