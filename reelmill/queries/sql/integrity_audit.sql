WITH offenders (violation, video_id) AS (
    SELECT 'video_without_channel', video_id FROM video_metadata ANTI JOIN channels ON channel_id = id
    UNION ALL
    SELECT 'transcript_without_video', video_id FROM transcripts ANTI JOIN video_metadata USING (video_id)
    UNION ALL
    SELECT 'chunks_without_transcript', video_id
    FROM transcript_chunks ANTI JOIN transcripts USING (video_id)
    UNION ALL
    SELECT 'frames_without_video', video_id FROM video_frames ANTI JOIN video_metadata USING (video_id)
    UNION ALL
    SELECT 'frames_without_stamp', video_id FROM video_frames JOIN video_metadata USING (video_id)
    WHERE frames_processed_at IS NULL
    UNION ALL
    SELECT 'stamp_without_frames', video_id FROM video_metadata ANTI JOIN video_frames USING (video_id)
    WHERE frames_processed_at IS NOT NULL
    UNION ALL
    SELECT 'frame_channel_differs', video_id FROM video_frames f JOIN video_metadata v USING (video_id)
    WHERE f.channel_id IS DISTINCT FROM v.channel_id
    UNION ALL
    SELECT 'shared_url', video_id FROM video_metadata WHERE webpage_url <> ''
    QUALIFY count(*) OVER (PARTITION BY webpage_url) > 1
)
SELECT violation, video_id, count(*) AS offending_rows FROM offenders GROUP BY ALL
