SELECT own.frame_id, own.path, own.captured_at, min(later.captured_at) AS expired_at,
       expired_at IS NOT NULL AS expired
FROM frames own
LEFT JOIN frames later
  ON coalesce(own.device_id, 'None') = coalesce(later.device_id, 'None')
 AND later.captured_at > own.captured_at + INTERVAL 5 MINUTE
GROUP BY own.frame_id, own.path, own.captured_at
