-- uses: channel_parse, handle_resolution
WITH incoming AS (
    SELECT * EXCLUDE (response_id, fetched_at, valid) FROM channel_parse
    WHERE response_id IN (SELECT response_id FROM handle_resolution WHERE status = 'ok')
)
SELECT i.*, TIMESTAMPTZ '2024-01-08 00:00:00+00' AS ingested_at, videos_last_processed,
    CASE WHEN c.id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM incoming i LEFT JOIN channels c ON i.id = c.id
UNION ALL
SELECT *, 'kept' FROM channels WHERE id NOT IN (SELECT id FROM incoming)
