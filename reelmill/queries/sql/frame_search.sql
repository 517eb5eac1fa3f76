-- uses: request_scores
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id))::INT AS rank,
    id, video_id, channel_id, timestamp_sec, score
FROM request_scores JOIN video_frames USING (id, video_id)
WHERE collection = 'video_frames' QUALIFY rank <= 10
