WITH loads (store, key_column, vector_size, stored_rows, given_rows) AS (
    SELECT 'channels', 'id', NULL, count(*), count(*) FROM channels
    UNION ALL
    SELECT 'video_metadata', 'video_id', NULL, count(*), count(*) FROM video_metadata
    UNION ALL
    SELECT 'transcripts', 'video_id', NULL, count(v.video_id), count(*)
    FROM transcripts t LEFT JOIN video_metadata v ON t.video_id = v.video_id
    UNION ALL
    SELECT 'transcript_chunks', 'id', 384, count(*) FILTER (len(vector) = 384), count(*)
    FROM transcript_chunks
    UNION ALL
    SELECT 'video_frames', 'id', 512, count(*) FILTER (len(vector) = 512), count(*) FROM video_frames
)
SELECT store, store <> 'transcript_chunks' AS created, key_column, vector_size,
    CASE WHEN vector_size IS NOT NULL THEN 'cosine' END AS distance,
    CASE WHEN store = 'video_frames' THEN 'int8' END AS quantization,
    CASE WHEN store = 'video_frames' THEN 0.99::DOUBLE END AS quantile,
    stored_rows, given_rows - stored_rows AS rejected_rows
FROM loads
