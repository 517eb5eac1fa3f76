SELECT video_id, channel_id, upload_date, view_count, (count(*) OVER w)::INT AS baseline_videos,
    median(view_count) OVER w AS baseline_views, view_count / baseline_views AS lift
FROM video_metadata WHERE channel_id <> '' AND upload_date IS NOT NULL AND view_count > 0
WINDOW w AS (
    PARTITION BY channel_id ORDER BY upload_date, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_videos >= 3 AND view_count >= 5 * baseline_views
