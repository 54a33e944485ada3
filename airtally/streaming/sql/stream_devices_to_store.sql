-- uses: publish_co2_readings, publish_people_counts
WITH published AS (
    SELECT read_at AS received_at, topic, payload FROM publish_co2_readings
    UNION ALL
    SELECT captured_at, topic, payload FROM publish_people_counts
), devices AS (
    SELECT string_split(topic, '/')[3] AS type, string_split(topic, '/')[4] AS device_id,
           count(*) AS measurements, avg(payload::DOUBLE) AS mean_value,
           min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM published GROUP BY ALL
)
SELECT *, last_seen >= max(last_seen) OVER () - INTERVAL 5 MINUTE AS active FROM devices
