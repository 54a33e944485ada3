SELECT row_number() OVER (ORDER BY read_at, co2) AS position, read_at AS received_at,
       co2::VARCHAR AS payload, 'CO2: ' || payload || ' ppm' AS display_text,
       position = count(*) OVER () AS showing
FROM sensor_reads
WHERE co2 != 0
