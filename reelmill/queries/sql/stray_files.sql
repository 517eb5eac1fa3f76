-- uses: storage_manifest, stored_files
SELECT uri, video_id, size_bytes,
    CASE WHEN video_id IN (SELECT video_id FROM stored_files) THEN 'redundant'
        WHEN folder = 'data/tmp' AND ext = 'mp4'
            AND video_id IN (SELECT video_id FROM video_metadata) THEN 'move_to_store'
        ELSE 'unclaimed' END AS status
FROM storage_manifest WHERE backend = 'local' AND NOT is_stored_video
