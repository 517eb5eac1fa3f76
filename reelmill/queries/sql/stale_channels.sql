SELECT id AS channel_id, handle AS channel_handle, uploads_playlist_id
FROM channels
WHERE videos_last_processed IS NULL OR videos_last_processed < TIMESTAMPTZ '2024-01-01 00:00:00+00'
