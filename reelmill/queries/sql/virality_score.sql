WITH inputs AS (
    SELECT video_id, v.view_count AS views,
        coalesce(like_count, 0) + coalesce(comment_count, 0) AS reactions,
        CASE WHEN subscriber_count > 0 AND hidden_subscriber_count IS NOT true
            THEN subscriber_count END AS subscribers,
        make_timestamp(epoch_us(v.ingested_at))::DATE - upload_date AS days,
        (CASE WHEN days < 1 THEN 1 ELSE days END)::INT AS age_days
    FROM video_metadata v LEFT JOIN channels c ON c.id = channel_id
), spreading AS (
    SELECT * EXCLUDE (days), CASE WHEN views IS NOT NULL THEN
        sqrt((1 + greatest(views, 0)) / subscribers) * (1 + greatest(reactions, 0)) ^ 0.15
            / age_days ^ 0.2 END AS spread
    FROM inputs
)
SELECT * EXCLUDE (spread), spread / (1 + spread) AS score FROM spreading
