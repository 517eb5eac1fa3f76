-- The distinct cleaned tags of each video.
SELECT DISTINCT video_id, lower(trim(raw, ' ')) AS tag
FROM (SELECT video_id, unnest(tags) AS raw FROM video_metadata) WHERE tag <> ''
