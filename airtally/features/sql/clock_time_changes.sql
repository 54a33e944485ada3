-- uses: room_series
WITH instants AS (
    SELECT room_id, datetime, arg_max(reading, measurement_id) AS reading
    FROM room_series WHERE type = 'co2'
    GROUP BY room_id, datetime
), questions AS (
    SELECT *, datetime - to_seconds(span) AS asked_for
    FROM (SELECT *, unnest([30, 60, 300, 900]) AS span FROM room_series WHERE type = 'co2')
), answers AS (
    SELECT own.*,
           if(back.datetime >= asked_for - INTERVAL 30 SECOND, own.reading - back.reading, NULL) AS change
    FROM questions own
    ASOF LEFT JOIN instants back ON own.room_id = back.room_id AND asked_for >= back.datetime
)
SELECT room_id, measurement_id, datetime, reading AS co2_value,
       max(change) FILTER (span = 30) AS change_30s, max(change) FILTER (span = 60) AS change_60s,
       max(change) FILTER (span = 300) AS change_300s, max(change) FILTER (span = 900) AS change_900s
FROM answers
GROUP BY room_id, measurement_id, datetime, reading
