WITH counted AS (SELECT frame_id, class_id, count(*) AS objects FROM detections GROUP BY ALL)
SELECT frame_id, class_id, class_name, coalesce(objects, 0) AS objects
FROM (SELECT frame_id, unnest((SELECT list(class_id) FROM classes)) AS class_id FROM frames)
JOIN classes USING (class_id)
LEFT JOIN counted USING (frame_id, class_id)
