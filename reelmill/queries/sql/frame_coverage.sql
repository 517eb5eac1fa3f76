-- uses: usable_vectors
WITH gaps AS (
    SELECT video_id, timestamp_sec,
        timestamp_sec - lag(timestamp_sec, 1, 0) OVER (PARTITION BY video_id ORDER BY timestamp_sec)
            AS gap
    FROM video_frames
    WHERE id IN (SELECT id FROM usable_vectors WHERE collection = 'video_frames')
)
SELECT video_id, duration_seconds, count(gap) AS frames, max(timestamp_sec) AS last_sec,
    greatest(max(gap), duration_seconds - coalesce(last_sec, 0)) AS longest_gap_sec,
    frames = 0 OR longest_gap_sec > 4 AS sparse
FROM video_metadata LEFT JOIN gaps USING (video_id)
WHERE frames_processed_at IS NOT NULL OR gap IS NOT NULL
GROUP BY video_id, duration_seconds
