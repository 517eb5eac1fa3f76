-- uses: video_parse, channel_parse
SELECT fetch_id, video_id, channel_id, v.fetched_at, v.view_count, response_id,
    CASE WHEN NOT hidden_subscriber_count THEN c.subscriber_count END AS subscriber_count,
    CASE WHEN NOT hidden_subscriber_count AND c.subscriber_count > 0
        THEN v.view_count / c.subscriber_count END AS views_per_subscriber
FROM video_parse v ASOF LEFT JOIN (
    SELECT * FROM channel_parse WHERE valid
    QUALIFY response_id = max(response_id) OVER (PARTITION BY id, fetched_at)
) c ON c.id = v.channel_id AND v.fetched_at >= c.fetched_at
WHERE v.valid
