SELECT video_id, channel_id, uri, size_bytes, greatest(frames_processed_at, transcribed_at) AS done_at
FROM video_metadata JOIN transcripts USING (video_id)
JOIN media_files ON uri = 'data/videos/' || video_id || '.mp4'
WHERE frames_processed_at IS NOT NULL
