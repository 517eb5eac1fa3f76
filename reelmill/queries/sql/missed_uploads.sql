-- uses: playlist_items, playlist_page_limit, latest_fetches, save_channels_job
WITH followed AS (SELECT uploads_playlist_id AS playlist_id FROM save_channels_job)
SELECT playlist_id, i.video_id, min(listed_at) AS first_listed_at,
    CASE WHEN duration_seconds > 120 THEN 'too_long'
        WHEN NOT valid THEN 'invalid_payload'
        WHEN i.url IN (SELECT url FROM playlist_page_limit SEMI JOIN followed USING (playlist_id))
            THEN 'pending'
        WHEN playlist_id IN (FROM followed) THEN 'needs_backfill'
        ELSE 'unfollowed' END AS reason
FROM playlist_items i LEFT JOIN latest_fetches f ON f.url = i.url
WHERE i.video_id NOT IN (SELECT video_id FROM video_metadata)
GROUP BY playlist_id, i.video_id, reason
