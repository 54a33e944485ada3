-- uses: sensor_series
WITH series AS (SELECT *, room_id AS series_id, (datetime, measurement_id) AS place FROM sensor_series)
SELECT * EXCLUDE (series_id, place) FROM (${co2_changes})
