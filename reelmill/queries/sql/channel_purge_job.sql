-- uses: handle_resolution
WITH followed AS (
    SELECT id FROM channels WHERE id IN (SELECT channel_id FROM handle_resolution)
        OR lower(handle) IN (SELECT lower(nullif(channel_handle, '')) FROM handle_list)
        OR lower(custom_url) IN (SELECT lower(nullif(channel_handle, '')) FROM handle_list)
), gone AS (
    SELECT id AS purged FROM channels WHERE id NOT IN (FROM followed) AND EXISTS (FROM followed)
), owners AS (
    SELECT video_id, purged FROM video_metadata LEFT JOIN gone ON channel_id = purged
), fates AS (
    SELECT 'channels' AS store, id AS row_key, purged FROM channels LEFT JOIN gone ON id = purged
    UNION ALL SELECT 'video_metadata', video_id, purged FROM owners
    UNION ALL SELECT 'transcripts', video_id, purged FROM transcripts LEFT JOIN owners USING (video_id)
    UNION ALL
    SELECT 'transcript_chunks', id, purged FROM transcript_chunks LEFT JOIN owners USING (video_id)
    UNION ALL
    SELECT 'video_frames', id, if(o.video_id IS NULL, g.purged, o.purged)
    FROM video_frames LEFT JOIN owners o USING (video_id) LEFT JOIN gone g ON channel_id = g.purged
    UNION ALL
    SELECT 'media_files', uri, purged
    FROM media_files LEFT JOIN owners ON regexp_extract(uri, '[^/]*$') = video_id || '.mp4'
)
SELECT store, row_key, purged IS NOT NULL AS removed, purged AS purged_channel_id FROM fates
