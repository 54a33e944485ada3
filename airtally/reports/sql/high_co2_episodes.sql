-- uses: room_series
-- Each low reading ends a stretch, and a stretch with a high reading holds exactly one episode.
WITH stretches AS (
    SELECT *, count(*) FILTER (reading < 800) OVER earlier AS stretch
    FROM room_series
    WHERE type = 'co2'
    WINDOW earlier AS (
        PARTITION BY room_id ORDER BY datetime, measurement_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), episodes AS (
    SELECT room_id, row_number() OVER (PARTITION BY room_id ORDER BY stretch) AS episode_no,
           min(datetime) FILTER (reading > 1000) AS opened_at,
           min(datetime) FILTER (reading < 800) AS closed_at, max(reading) AS peak_co2
    FROM stretches
    GROUP BY room_id, stretch
    HAVING peak_co2 > 1000
)
SELECT *, (SELECT max(reading) FROM room_series seen
           WHERE seen.room_id = episodes.room_id AND type = 'camera'
             AND datetime BETWEEN opened_at AND coalesce(closed_at, 'infinity')) AS max_people
FROM episodes
