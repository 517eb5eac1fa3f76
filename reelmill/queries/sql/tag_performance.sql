-- uses: video_tags
SELECT tag, count(*) AS videos, count(DISTINCT nullif(channel_id, '')) AS creators,
    (sum(view_count) FILTER (view_count > 0))::BIGINT AS total_views,
    median(view_count) FILTER (view_count > 0) AS median_views,
    sum(coalesce(like_count, 0) + coalesce(comment_count, 0)) FILTER (view_count > 0) / total_views
        AS engagement_rate,
    first(video_id ORDER BY view_count DESC, video_id) FILTER (view_count > 0) AS top_video_id
FROM video_tags JOIN video_metadata USING (video_id) GROUP BY tag
