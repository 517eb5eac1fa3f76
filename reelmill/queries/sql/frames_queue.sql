SELECT * EXCLUDE (frames_processed_at),
    video_id IN (SELECT video_id FROM transcripts) AS transcript_exists
FROM video_metadata WHERE frames_processed_at IS NULL
