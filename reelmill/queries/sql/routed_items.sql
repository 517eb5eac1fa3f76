-- The action for the recent items of every playlist, due or not.
-- uses: playlist_page_limit, latest_fetches
SELECT playlist_id, position, i.url, fetch_id, f.video_id, duration_seconds,
    CASE WHEN valid IS NOT true THEN 'failed'
        WHEN processed THEN 'metadata_only'
        WHEN duration_seconds > 120 THEN 'too_long'
        WHEN 'data/videos/' || f.video_id || '.mp4' IN (SELECT uri FROM media_files) THEN 'reuse'
        ELSE 'fetch' END AS action
FROM playlist_page_limit i LEFT JOIN latest_fetches f ON i.url = f.url
