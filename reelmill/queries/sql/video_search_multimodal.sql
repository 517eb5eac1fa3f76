-- uses: request_scores
WITH sides AS (
    SELECT request_id, video_id, max(score) FILTER (collection = 'transcript_chunks') AS speech_score,
        max(score) FILTER (collection = 'video_frames') AS visual_score
    FROM request_scores GROUP BY ALL
), scored AS (
    SELECT *, (coalesce(speech_score, 0) + coalesce(visual_score, 0)) / 2 AS score FROM sides
)
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, video_id))::INT AS rank,
    video_id, speech_score, visual_score, score
FROM scored QUALIFY rank <= 10
