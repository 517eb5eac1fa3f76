-- The payloads without any problem, as typed rows.
-- uses: video_field_values
WITH sound AS (
    SELECT fetch_id, position, map(list(field), list(content)) AS f
    FROM video_field_values GROUP BY fetch_id, position HAVING count(problem) = 0
)
SELECT fetch_id, position, f['video_id'] AS video_id, coalesce(f['title'], '') AS title,
    coalesce(f['channel'], '') AS channel, coalesce(f['channel_id'], '') AS channel_id,
    coalesce(f['duration_seconds']::BIGINT, 0) AS duration_seconds,
    coalesce(f['view_count']::BIGINT, 0) AS view_count,
    f['like_count']::BIGINT AS like_count, f['comment_count']::BIGINT AS comment_count,
    strptime(f['upload_date'], '%Y%m%d')::DATE AS upload_date,
    coalesce(f['description'], '') AS description,
    json_extract_string(coalesce(f['tags'], '[]'), '$[*]') AS tags,
    coalesce(f['webpage_url'], '') AS webpage_url
FROM sound
