-- The chunk collection before and after a rebuild at 100 words, without its vectors.
-- uses: spoken_chunks
WITH fresh AS (
    SELECT * FROM spoken_chunks WHERE budget = 100 AND result_id IS NULL
    QUALIFY chunk_no = max(chunk_no) OVER (PARTITION BY id)
)
SELECT id, video_id, start_time, end_time, segment_ids, words,
    CASE WHEN id IN (SELECT id FROM transcript_chunks) THEN 'replaced' ELSE 'added' END AS change
FROM fresh
UNION ALL
SELECT id, video_id, start_time, end_time, segment_ids, NULL, 'removed'
FROM transcript_chunks WHERE id NOT IN (SELECT id FROM fresh)
