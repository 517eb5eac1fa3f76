-- uses: stored_files
SELECT f.video_id, modified_at AS saved_at,
    CASE WHEN result_id IS NOT NULL THEN 'matched'
        WHEN modified_at > TIMESTAMPTZ '2024-01-06 00:00:00+00' THEN 'waiting'
        ELSE 'unmatched' END AS status,
    result_id, (epoch_us(finished_at) - epoch_us(modified_at)) / 1e6 AS lag_seconds
FROM stored_files f LEFT JOIN speech_results r ON r.video_id = f.video_id
    AND epoch_us(finished_at) - epoch_us(modified_at) BETWEEN 0 AND 48 * 3600 * 1e6
QUALIFY row_number() OVER (PARTITION BY f.video_id ORDER BY finished_at, result_id) = 1
