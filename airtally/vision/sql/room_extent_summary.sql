-- uses: room_extent, room_frames
SELECT room_id, m3, m2, count(*) AS maps, min(max_distance) AS min_extent,
       median(max_distance) AS median_extent, max(max_distance) AS max_extent
FROM room_extent JOIN room_frames USING (frame_id)
WHERE max_distance IS NOT NULL
GROUP BY room_id, m3, m2
