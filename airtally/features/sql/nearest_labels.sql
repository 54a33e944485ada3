-- Each row of a relation `unlabelled` with the nearest row of `counts` that has its `camera`.
WITH instants AS (
    SELECT camera, datetime,
           max({'id': measurement_id, 'time': datetime, 'people': reading}) AS highest,
           min({'id': measurement_id, 'time': datetime, 'people': reading}) AS lowest
    FROM counts
    GROUP BY camera, datetime
), matched AS (
    SELECT own.*,
           CASE WHEN back.datetime IS NULL
                  OR epoch_us(ahead.datetime) - epoch_us(own.datetime)
                     < epoch_us(own.datetime) - epoch_us(back.datetime)
                THEN ahead.lowest ELSE back.highest END AS partner
    FROM unlabelled own
    ASOF LEFT JOIN instants back ON own.camera = back.camera AND own.datetime >= back.datetime
    ASOF LEFT JOIN instants ahead ON own.camera = ahead.camera AND own.datetime < ahead.datetime
)
SELECT * EXCLUDE (camera, partner), partner.id AS camera_measurement_id,
       partner.time AS camera_at, partner.people AS camera_value
FROM matched
