-- The points that frame extraction writes, without their vectors.
-- uses: keyframe_plan
SELECT id, video_id, channel_id, timestamp_sec,
    TIMESTAMPTZ '2024-01-08 00:00:00+00' AS frames_processed_at,
    video_id IN (SELECT video_id FROM transcripts) AS delete_file
FROM keyframe_plan JOIN video_metadata USING (video_id)
