-- uses: latest_fetches
SELECT f.* EXCLUDE (fetch_id, url, fetched_at, valid, processed), 'mp4' AS ext, '' AS storage_uri,
    TIMESTAMPTZ '2024-01-08 00:00:00+00' AS ingested_at, frames_processed_at,
    v.view_count AS previous_view_count, v.storage_uri AS previous_storage_uri
FROM latest_fetches f LEFT JOIN video_metadata v ON v.video_id = f.video_id
WHERE valid AND processed QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY f.video_id)
