-- uses: room_frames, class_histogram
SELECT room_id, class_id, class_name, frame_total AS room_frames, count(*) AS frames_with_class,
       max(objects) AS max_objects, sum(objects) / frame_total AS mean_objects
FROM room_frames JOIN class_histogram USING (frame_id)
WHERE objects > 0
GROUP BY room_id, class_id, class_name, frame_total
