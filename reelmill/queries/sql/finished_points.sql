-- The points of stored transcripts that have none, without their vectors.
-- uses: spoken_chunks
SELECT * FROM spoken_chunks
WHERE budget = 200 AND result_id IS NULL
    AND video_id NOT IN (SELECT video_id FROM transcript_chunks)
QUALIFY chunk_no = max(chunk_no) OVER (PARTITION BY id)
