-- The routed items of the channels that are due once the channel table is refreshed.
-- uses: save_channels_job, routed_items
SELECT c.id AS listed_by, r.*
FROM save_channels_job c JOIN routed_items r ON playlist_id = uploads_playlist_id
WHERE videos_last_processed IS NULL OR videos_last_processed < TIMESTAMPTZ '2024-01-01 00:00:00+00'
