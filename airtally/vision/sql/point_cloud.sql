-- uses: depth_pixels
SELECT frame_id, r // 2 * ((width + 1) // 2) + c // 2 AS point_id,
       (c // 2 - width / 4) * depth * pixel_size AS x,
       (r // 2 - height / 4) * depth * pixel_size AS y,
       1e-3 * depth AS z
FROM depth_pixels
WHERE r % 2 = 0 AND c % 2 = 0
