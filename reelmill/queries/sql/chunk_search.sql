-- uses: request_scores
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, id))::INT AS rank,
    id, video_id, start_time, end_time, title, score
FROM request_scores JOIN transcript_chunks USING (id, video_id)
LEFT JOIN video_metadata USING (video_id)
WHERE collection = 'transcript_chunks' QUALIFY rank <= 10
