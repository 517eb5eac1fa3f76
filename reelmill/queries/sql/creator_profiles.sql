-- uses: video_tags
WITH totals AS (
    SELECT channel_id, count(*) AS uploads,
        (sum(view_count) FILTER (view_count > 0))::BIGINT AS total_views,
        median(view_count) FILTER (view_count > 0) AS median_views,
        sum(coalesce(like_count, 0) + coalesce(comment_count, 0)) FILTER (view_count > 0)
            / total_views AS engagement_rate,
        max(upload_date) AS last_upload
    FROM video_metadata GROUP BY channel_id
), languages AS (
    SELECT channel_id, first(lang ORDER BY n DESC, lang) AS main_lang
    FROM (
        SELECT channel_id, lang, count(*) AS n FROM video_metadata JOIN transcripts USING (video_id)
        WHERE lang IS NOT NULL GROUP BY ALL
    ) GROUP BY channel_id
), favourites AS (
    SELECT channel_id, list(tag ORDER BY n DESC, tag)[1:3] AS tags
    FROM (
        SELECT channel_id, tag, count(*) AS n FROM video_metadata JOIN video_tags USING (video_id)
        GROUP BY ALL
    ) GROUP BY channel_id
)
SELECT id AS channel_id, title, subscriber_count, coalesce(uploads, 0) AS videos, total_views,
    median_views, engagement_rate, last_upload, main_lang, coalesce(tags, []) AS top_tags
FROM channels LEFT JOIN totals t ON t.channel_id = id LEFT JOIN languages l ON l.channel_id = id
LEFT JOIN favourites f ON f.channel_id = id
