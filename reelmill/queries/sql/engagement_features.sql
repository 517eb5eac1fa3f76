SELECT video_id, channel_id, v.view_count,
    CASE WHEN v.view_count > 0
        THEN coalesce(like_count + comment_count, like_count, comment_count) / v.view_count END
        AS engagement_rate,
    CASE WHEN subscriber_count > 0 AND hidden_subscriber_count IS NOT true
        THEN v.view_count / subscriber_count END AS views_per_subscriber,
    CASE WHEN v.view_count IS NOT NULL AND channel_id <> ''
        THEN percent_rank() OVER (PARTITION BY channel_id, v.view_count IS NULL ORDER BY v.view_count)
        END AS channel_percentile
FROM video_metadata v LEFT JOIN channels c ON c.id = channel_id
