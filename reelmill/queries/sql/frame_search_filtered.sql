-- uses: request_scores
WITH moments AS (
    SELECT request_id, video_id, id, timestamp_sec, score
    FROM request_scores JOIN video_frames f USING (id, video_id)
    JOIN search_requests r USING (request_id) LEFT JOIN video_metadata USING (video_id)
    WHERE collection = 'video_frames' AND (r.channel_id IS NULL OR r.channel_id = f.channel_id)
        AND (min_views IS NULL OR view_count >= min_views)
    QUALIFY row_number() OVER (PARTITION BY request_id, video_id ORDER BY score DESC, timestamp_sec, id) = 1
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, video_id))::INT AS rank,
    video_id, id, timestamp_sec, score
FROM moments QUALIFY rank <= 10
