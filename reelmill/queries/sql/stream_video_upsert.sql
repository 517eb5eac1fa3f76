-- uses: video_parse
WITH winners AS (
    SELECT p.* EXCLUDE (fetch_id, url, fetched_at, valid), 'mp4' AS ext,
        CASE WHEN v.video_id IS NULL THEN '' ELSE v.storage_uri END AS storage_uri,
        fetched_at AS ingested_at, frames_processed_at, fetch_id
    FROM video_parse p LEFT JOIN video_metadata v ON v.video_id = p.video_id
    WHERE valid AND (v.ingested_at > fetched_at) IS NOT true
    QUALIFY row_number() OVER (PARTITION BY p.video_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM video_metadata WHERE video_id NOT IN (SELECT video_id FROM winners)
