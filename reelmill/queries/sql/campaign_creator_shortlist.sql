-- uses: request_scores
WITH audiences AS (
    SELECT request_id, v.channel_id, handle, count(*) AS matching_videos,
        sum(coalesce(v.view_count, 0))::BIGINT AS matching_views,
        sum(coalesce(like_count, 0) + coalesce(comment_count, 0)) AS reactions
    FROM (SELECT DISTINCT request_id, video_id FROM request_scores WHERE score >= 0.55)
    JOIN search_requests USING (request_id) JOIN video_metadata v USING (video_id)
    JOIN channels c ON c.id = v.channel_id
    WHERE min_views IS NULL OR coalesce(v.view_count, 0) >= min_views GROUP BY ALL
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY matching_views DESC, channel_id))::INT AS rank,
    channel_id, handle, matching_videos, matching_views,
    CASE WHEN matching_views > 0 THEN reactions / matching_views END AS engagement_rate
FROM audiences QUALIFY rank <= 5
