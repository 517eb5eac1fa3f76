-- uses: stored_files
WITH moves AS (
    SELECT video_id, uri AS source_uri, 's3://media.example/videos/' || video_id || '.mp4' AS target_uri,
        'video/mp4' AS content_type, size_bytes
    FROM stored_files
)
SELECT m.*, CASE WHEN uri IS NULL THEN 'upload' WHEN f.size_bytes = m.size_bytes THEN 'present'
    ELSE 'size_differs' END AS action
FROM moves m LEFT JOIN media_files f ON uri = target_uri
