-- uses: stale_channels, routed_items
SELECT channel_id, r.* EXCLUDE (playlist_id)
FROM stale_channels JOIN routed_items r ON playlist_id = uploads_playlist_id
