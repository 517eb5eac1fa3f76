-- The chunk collection after an upsert of all results' chunks, without its vectors.
-- uses: chunk_transcripts
SELECT id, video_id, start_time, end_time, segment_ids,
    CASE WHEN id IN (SELECT id FROM transcript_chunks) THEN 'replaced' ELSE 'inserted' END AS change
FROM chunk_transcripts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY result_id DESC, chunk_no DESC) = 1
UNION ALL
SELECT id, video_id, start_time, end_time, segment_ids, 'kept'
FROM transcript_chunks WHERE id NOT IN (SELECT id FROM chunk_transcripts)
