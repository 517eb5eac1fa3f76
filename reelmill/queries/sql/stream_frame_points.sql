-- uses: keyframe_plan, frames_restart, stored_files
SELECT s.video_id,
    CASE WHEN v.video_id IS NULL THEN 'unknown_video'
        WHEN v.frames_processed_at IS NOT NULL THEN 'already_done'
        WHEN written IS NULL THEN 'skipped' ELSE 'stored' END AS outcome,
    coalesce(written, 0) AS points_written, last_timestamp_sec,
    coalesce(points_after, (SELECT count(*) FROM video_frames f WHERE f.video_id = s.video_id))
        AS points_total,
    r.frames_processed_at
FROM stored_files s
LEFT JOIN video_metadata v ON v.video_id = s.video_id
LEFT JOIN frames_restart r ON r.video_id = s.video_id
LEFT JOIN (
    SELECT video_id, count(*) AS written, max(timestamp_sec) AS last_timestamp_sec
    FROM keyframe_plan GROUP BY video_id
) p ON p.video_id = s.video_id
