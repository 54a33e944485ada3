-- uses: scored_labels
SELECT room_id, (row_number() OVER worst_first)::INTEGER AS position, measurement_id, datetime,
       actual, predicted
FROM scored_labels
WHERE model = 'general'
WINDOW worst_first AS (PARTITION BY room_id ORDER BY round(abs(error), 6) DESC, measurement_id)
QUALIFY position <= 20
