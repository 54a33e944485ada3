-- uses: collect_measurements
WITH measurements AS (SELECT * FROM collect_measurements),
     clean_readings AS (${clean_readings}),
     windowed AS (
         SELECT room_id, date_trunc('minute', datetime) - to_minutes(unnest(range(5))) AS window_start,
                if(type = 'co2', reading, NULL) AS co2, if(type = 'camera', reading, NULL) AS people
         FROM (${room_series})
     )
SELECT room_id, window_start, count(co2) AS co2_readings, count(people) AS camera_readings,
       avg(co2) AS mean_co2, max(co2) AS max_co2, avg(people) AS mean_people
FROM windowed
GROUP BY room_id, window_start
