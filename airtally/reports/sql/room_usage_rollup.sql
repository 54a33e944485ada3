-- uses: room_series
WITH described AS (
    SELECT coalesce(room_name, '') AS name, isodow(datetime)::INTEGER AS day_no,
           hour(datetime)::INTEGER AS hour_no,
           if(type = 'co2', reading, NULL) AS co2, if(type = 'camera', reading, NULL) AS people
    FROM room_series JOIN rooms USING (room_id)
)
SELECT CASE WHEN name IS NULL THEN 'all' WHEN day_no IS NULL THEN 'room'
            WHEN hour_no IS NULL THEN 'weekday' ELSE 'hour' END AS level,
       coalesce(name, '') AS room_name, coalesce(day_no, -1) AS weekday, coalesce(hour_no, -1) AS hour,
       count(co2) AS co2_readings, count(people) AS camera_readings,
       avg(co2) AS mean_co2, max(co2) AS max_co2, avg(people) AS mean_people, max(people) AS max_people
FROM described
GROUP BY ROLLUP (name, day_no, hour_no)
HAVING count(*) > 0
