WITH responses AS (
    SELECT 'channel_responses' AS source, response_id AS id, fetched_at AS landed, body
    FROM channel_responses
    UNION SELECT 'playlist_pages', page_id, listed_at, body FROM playlist_pages
    UNION SELECT 'video_infos', fetch_id, fetched_at, body FROM video_infos
)
SELECT source, make_timestamp(epoch_us(landed))::DATE AS landing_day, count(*) AS responses,
    count(*) - count(body) AS null_bodies, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    min(id) AS first_id, max(id) AS last_id
FROM responses GROUP BY ALL
