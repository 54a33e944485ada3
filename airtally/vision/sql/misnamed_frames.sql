WITH named AS (
    SELECT *, string_split(path, '/')[-1] AS name, string_split(name, '.')[-1] AS extension FROM frames
)
SELECT * EXCLUDE (name, extension),
       strftime(captured_at, 'image_%Y%m%d_%H%M%S.') || extension AS expected_name,
       (epoch_us(captured_at) - epoch_us(try_strptime(name[:-len(extension) - 1], 'image_%Y%m%d_%H%M%S.')))
           / 1e6 AS seconds_after_name
FROM named
WHERE name != expected_name
