-- uses: stored_files
SELECT coalesce(v.video_id, f.video_id) AS video_id,
    CASE WHEN v.video_id IS NULL THEN 'orphan_file'
        WHEN storage_uri = uri THEN 'ok'
        WHEN uri IS NOT NULL THEN 'wrong_uri'
        WHEN frames_processed_at IS NOT NULL AND v.video_id IN (SELECT video_id FROM transcripts)
            THEN 'released'
        ELSE 'missing_file' END AS status,
    storage_uri AS recorded_uri, uri AS file_uri, size_bytes
FROM video_metadata v FULL JOIN stored_files f ON v.video_id = f.video_id
