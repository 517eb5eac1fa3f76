-- uses: measured_vectors
WITH points AS (
    SELECT video_id,
        count_if(collection = 'transcript_chunks') AS chunks,
        count_if(collection = 'transcript_chunks' AND problem IS NOT NULL) AS bad_chunks,
        count_if(collection = 'video_frames') AS frames,
        count_if(collection = 'video_frames' AND problem IS NOT NULL) AS bad_frames
    FROM measured_vectors WHERE id IS NOT NULL GROUP BY video_id
), facts AS (
    SELECT *, v.video_id IS NOT NULL AS known, t.video_id IS NOT NULL AS transcribed,
        'data/videos/' || video_id || '.mp4' IN (SELECT uri FROM media_files) AS has_file
    FROM video_metadata v FULL JOIN transcripts t USING (video_id) FULL JOIN points USING (video_id)
), changes AS (
    SELECT video_id, transcribed AND NOT known AS transcript_removed,
        coalesce(if(NOT (known AND transcribed) OR bad_chunks > 0, chunks, 0), 0)::BIGINT
            AS chunks_removed,
        coalesce(if(known, bad_frames, frames), 0)::BIGINT AS frames_removed,
        frames_processed_at IS NOT NULL AND (frames_removed > 0 OR coalesce(frames, 0) = 0)
            AS stamp_cleared,
        known AND has_file AND NOT EXISTS (FROM media_files WHERE uri = storage_uri) AS uri_restored,
        known AND NOT has_file AND (frames_processed_at IS NULL OR stamp_cleared OR NOT transcribed)
            AS needs_download
    FROM facts
)
SELECT * FROM changes
WHERE transcript_removed OR chunks_removed + frames_removed > 0 OR stamp_cleared OR uri_restored
