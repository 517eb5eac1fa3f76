SELECT * FROM (
    SELECT video_id, channel_id,
        CASE WHEN uri IS NULL THEN 'no_file'
            WHEN fps IS NULL OR frame_count IS NULL OR pixels IS NULL
                OR (width >= 1 AND height >= 1) IS NOT true THEN 'unreadable'
            WHEN NOT isfinite(fps) OR fps * 3 < 1 THEN 'bad_rate'
            WHEN frame_count < 1 OR octet_length(pixels) < 3::HUGEINT * width * height THEN 'no_frames'
        END AS reason,
        size_bytes
    FROM video_metadata LEFT JOIN media_files ON uri = 'data/videos/' || video_id || '.mp4'
    WHERE frames_processed_at IS NULL
) WHERE reason IS NOT NULL
