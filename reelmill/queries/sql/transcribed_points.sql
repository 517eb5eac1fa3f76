-- The points that transcription writes, without their vectors.
-- uses: chunk_transcripts, insert_transcripts
SELECT c.*, lang, model_name
FROM chunk_transcripts c JOIN insert_transcripts USING (result_id) WHERE outcome = 'inserted'
QUALIFY chunk_no = max(chunk_no) OVER (PARTITION BY id)
