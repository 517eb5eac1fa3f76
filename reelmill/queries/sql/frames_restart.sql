-- uses: keyframe_plan
WITH points AS (
    SELECT id, video_id FROM keyframe_plan
    UNION ALL
    SELECT id, video_id FROM video_frames WHERE id NOT IN (SELECT id FROM keyframe_plan)
)
SELECT video_id,
    CASE WHEN video_id IN (SELECT video_id FROM keyframe_plan)
        THEN TIMESTAMPTZ '2024-01-08 00:00:00+00' ELSE frames_processed_at END AS frames_processed_at,
    (SELECT count(*) FROM video_frames f WHERE f.video_id = v.video_id) AS points_before,
    (SELECT count(*) FROM points p WHERE p.video_id = v.video_id) AS points_after
FROM video_metadata v
