-- uses: video_parse
WITH winners AS (
    SELECT * EXCLUDE (fetch_id, url, fetched_at, valid) FROM video_parse WHERE valid
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY video_id)
)
SELECT w.*, 'mp4' AS ext, coalesce(uri, '') AS storage_uri,
    TIMESTAMPTZ '2024-01-08 00:00:00+00' AS ingested_at, frames_processed_at,
    CASE WHEN v.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM winners w LEFT JOIN video_metadata v ON v.video_id = w.video_id
LEFT JOIN media_files ON uri = 'data/videos/' || w.video_id || '.mp4'
UNION ALL
SELECT *, 'kept' FROM video_metadata WHERE video_id NOT IN (SELECT video_id FROM winners)
