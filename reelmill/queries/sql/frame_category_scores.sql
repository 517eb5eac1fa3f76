-- uses: request_scores
WITH best AS (
    SELECT id, category, max(score) AS score FROM request_scores JOIN search_requests USING (request_id)
    WHERE collection = 'video_frames' AND category IS NOT NULL GROUP BY ALL
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY score DESC, category))::INT AS rank,
    video_id, timestamp_sec, category, score
FROM best JOIN video_frames USING (id) QUALIFY rank <= 3
