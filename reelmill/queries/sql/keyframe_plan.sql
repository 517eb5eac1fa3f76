-- uses: file_keyframes
SELECT * FROM file_keyframes
WHERE video_id IN (SELECT video_id FROM video_metadata WHERE frames_processed_at IS NULL)
