-- uses: class_histogram
WITH by_name AS (
    SELECT frame_id, class_name, min(class_id) AS first_id, sum(objects)::BIGINT AS total
    FROM class_histogram
    GROUP BY frame_id, class_name
)
SELECT frame_id, to_json(map_from_entries(list((class_name, total) ORDER BY first_id)))::VARCHAR AS objects
FROM by_name
GROUP BY frame_id
