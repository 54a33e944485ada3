-- uses: training_set
SELECT measurement_id, room_id,
       if(row_number() OVER shuffled <= ceil(count(*) OVER () / 5), 'test', 'train') AS subset
FROM training_set
WINDOW shuffled AS (ORDER BY md5('42:' || measurement_id), measurement_id)
