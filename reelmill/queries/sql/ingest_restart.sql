-- uses: save_channels_job, ingest_videos_job
SELECT id AS channel_id, handle, c.ingested_at,
    CASE WHEN c.videos_last_processed >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
        THEN c.videos_last_processed ELSE TIMESTAMPTZ '2024-01-08 00:00:00+00' END
        AS videos_last_processed,
    count(video_id) AS videos,
    count(*) FILTER (v.ingested_at = TIMESTAMPTZ '2024-01-08 00:00:00+00') AS videos_refreshed,
    coalesce(sum(v.view_count), 0)::BIGINT AS total_views
FROM save_channels_job c LEFT JOIN ingest_videos_job v ON v.channel_id = c.id GROUP BY ALL
