-- Every distinct stored value and payload that is strict JSON, with the number that it holds
-- itself and the number that it holds when an object gives way to its member `value`.
WITH texts AS (
    SELECT text, regexp_replace(text, '"(\\.|[^"\\])*"', '""', 'g') AS without_strings
    FROM (SELECT value AS text FROM measurements UNION SELECT payload FROM messages)
), strict AS (
    SELECT text FROM texts
    WHERE json_valid(text) AND NOT regexp_matches(without_strings, '(?i)nan|inf|,\s*[\]}]')
), members AS (
    SELECT text, path, try(json_type(text, path)) AS kind,
           trim(try(json_extract_string(text, path)), ' ') AS content
    FROM (SELECT text, unnest(['$', '$.value']) AS path FROM strict)
), numbers AS (
    SELECT text, path, kind,
           CASE WHEN kind = 'BOOLEAN' THEN (content = 'true')::DOUBLE
                WHEN regexp_full_match(content, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(content AS DOUBLE) END AS number
    FROM members
)
SELECT text,
       max(kind) FILTER (path = '$') AS kind,
       max(number) FILTER (path = '$' AND isfinite(number)) AS number,
       max(number) FILTER (isfinite(number)) AS unwrapped_number
FROM numbers
GROUP BY text
