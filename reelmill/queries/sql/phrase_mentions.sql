-- uses: spoken_segments
WITH phrases AS (
    SELECT request_id, lower(trim(regexp_replace(query_text, '[^\p{L}\p{N}]+', ' ', 'g'))) AS phrase
    FROM search_requests
), lines AS (
    SELECT video_id, start_time, lower(regexp_replace(text, '[^\p{L}\p{N}]+', ' ', 'g')) AS line
    FROM spoken_segments WHERE result_id IS NULL AND start_time IS NOT NULL
)
SELECT request_id, video_id, count(*) AS mentions, min(start_time) AS first_start
FROM phrases JOIN lines ON contains(' ' || line || ' ', ' ' || phrase || ' ')
WHERE phrase <> '' GROUP BY ALL
