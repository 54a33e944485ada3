-- uses: depth_pixels
-- A point is kept for the pairwise search only if the far corner of the bounding box is at least
-- as distant from it as the farthest point is from the deepest one.
WITH cloud AS (
    SELECT frame_id, pixel, (c - width / 2) * depth * pixel_size AS x,
           (r - height / 2) * depth * pixel_size AS y, 1e-3 * depth AS z
    FROM depth_pixels
), bounded AS (
    SELECT *,
           greatest(x - min(x) OVER map, max(x) OVER map - x) ^ 2
           + greatest(y - min(y) OVER map, max(y) OVER map - y) ^ 2
           + greatest(z - min(z) OVER map, max(z) OVER map - z) ^ 2 AS at_most,
           list_distance([x, y, z], arg_max([x, y, z], x * x + y * y + z * z) OVER map) ^ 2 AS at_least
    FROM cloud
    WINDOW map AS (PARTITION BY frame_id)
), outer_points AS (
    SELECT * FROM bounded QUALIFY at_most >= 0.999 * max(at_least) OVER (PARTITION BY frame_id)
), longest AS (
    SELECT frame_id,
           max({'squared': (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)
                           + (a.z - b.z) * (a.z - b.z),
                'a': -a.pixel, 'b': -b.pixel}) AS best
    FROM outer_points a JOIN outer_points b USING (frame_id)
    WHERE a.pixel < b.pixel
    GROUP BY frame_id
)
SELECT frame_id, coalesce(points, 0) AS points, sqrt(best.squared) AS max_distance,
       -best.a AS point_a, -best.b AS point_b
FROM depth_maps
LEFT JOIN (SELECT frame_id, count(*) AS points FROM cloud GROUP BY frame_id) USING (frame_id)
LEFT JOIN longest USING (frame_id)
