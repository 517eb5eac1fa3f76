-- uses: spoken_chunks
SELECT result_id, chunk_no, id, video_id, start_time, end_time, segment_ids, text, words
FROM spoken_chunks WHERE budget = 200 AND result_id IS NOT NULL
