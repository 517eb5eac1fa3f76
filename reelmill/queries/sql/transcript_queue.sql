SELECT * EXCLUDE (frames_processed_at) FROM video_metadata
WHERE video_id NOT IN (SELECT video_id FROM transcripts)
