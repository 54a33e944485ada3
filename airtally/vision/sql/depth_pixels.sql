SELECT frame_id, height, width, pixel, pixel // width AS r, pixel % width AS c, depth,
       if(isfinite(pixel_size), pixel_size, 1.12e-6) AS pixel_size
FROM (
    SELECT frame_id, height, width, pixel_size, unnest(depths)::DOUBLE AS depth,
           unnest(range(len(depths))) AS pixel
    FROM depth_maps
    WHERE height > 0 AND width > 0 AND len(depths) = height::BIGINT * width
)
WHERE isfinite(depth)
