-- uses: request_scores
SELECT request_id, video_id, count(*) AS matching_frames, max(score) AS best_score,
    min(timestamp_sec) AS first_timestamp_sec
FROM request_scores JOIN video_frames f USING (id, video_id) JOIN search_requests r USING (request_id)
WHERE collection = 'video_frames' AND score >= 0.6
    AND (r.channel_id IS NULL OR r.channel_id = f.channel_id)
GROUP BY ALL
