-- uses: room_training_sets
WITH moments AS (
    SELECT room_id, count(*) AS labelled_rows, avg(p) AS mean_p, avg(e) AS mean_e, avg(c) AS mean_c,
           corr(p, e) AS pe,
           (corr(p, c) - pe * corr(e, c)) / (1 - pe * pe) * stddev_pop(c) / stddev_pop(p) AS slope_p,
           (corr(e, c) - pe * corr(p, c)) / (1 - pe * pe) * stddev_pop(c) / stddev_pop(e) AS slope_e,
           min(c) = max(c) AS is_flat,
           count(*) >= 3 AND min(p) < max(p) AND min(e) < max(e) AND abs(pe) <= 0.9999 AS is_defined
    FROM (
        SELECT room_id, camera_value AS p, co2_value - co2_change_300s AS e, co2_change_300s AS c
        FROM room_training_sets
    )
    GROUP BY room_id
), fitted AS (
    SELECT *, if(is_flat, 0, slope_p) AS rise, if(is_flat, 0, -slope_e) AS fall,
           mean_c - rise * mean_p + fall * mean_e AS base
    FROM moments
)
SELECT room_id, labelled_rows,
       CASE WHEN is_defined THEN if(abs(base) < 1e-9, 0, base) END AS intercept,
       CASE WHEN is_defined THEN if(abs(rise) < 1e-9, 0, rise) END AS ppm_per_person,
       CASE WHEN is_defined THEN if(abs(fall) < 1e-9, 0, fall) END AS air_exchange
FROM fitted
