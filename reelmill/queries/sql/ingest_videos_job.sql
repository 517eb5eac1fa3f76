-- uses: ingested_items, video_parse
WITH winners AS (
    SELECT * FROM ingested_items WHERE action IN ('metadata_only', 'reuse', 'fetch')
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY listed_by, position) = 1
)
SELECT p.* EXCLUDE (fetch_id, url, fetched_at, valid), 'mp4' AS ext,
    CASE WHEN action = 'metadata_only' THEN '' ELSE 'data/videos/' || p.video_id || '.mp4' END
        AS storage_uri,
    TIMESTAMPTZ '2024-01-08 00:00:00+00' AS ingested_at, frames_processed_at,
    CASE WHEN v.video_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM winners w JOIN video_parse p ON w.fetch_id = p.fetch_id
LEFT JOIN video_metadata v ON v.video_id = p.video_id
UNION ALL
SELECT *, 'kept' FROM video_metadata WHERE video_id NOT IN (SELECT video_id FROM winners)
