-- The vectors of both collections and of the requests, each with its norm and its problem.
WITH vectors AS (
    SELECT 'transcript_chunks' AS collection, 384 AS size, id, video_id, NULL AS request_id, vector
    FROM transcript_chunks
    UNION ALL SELECT 'video_frames', 512, id, video_id, NULL, vector FROM video_frames
    UNION ALL SELECT 'transcript_chunks', 384, NULL, NULL, request_id, text_vector FROM search_requests
    UNION ALL SELECT 'video_frames', 512, NULL, NULL, request_id, image_vector FROM search_requests
)
SELECT * REPLACE (vector::DOUBLE[] AS vector),
    sqrt(list_sum([x::DOUBLE * x FOR x IN vector])) AS norm,
    CASE WHEN vector IS NULL THEN 'missing'
        WHEN len(vector) <> size THEN 'wrong_size'
        WHEN len([x FOR x IN vector IF isfinite(x)]) < size THEN 'not_finite'
        WHEN norm = 0 THEN 'zero' END AS problem
FROM vectors
