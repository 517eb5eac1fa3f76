-- uses: channel_parse, save_channels_job, playlist_items, playlist_page_limit, latest_fetches
WITH RECURSIVE due AS (
    SELECT uploads_playlist_id AS playlist_id FROM save_channels_job
    WHERE coalesce(videos_last_processed < TIMESTAMPTZ '2024-01-01 00:00:00+00', true)
), listings AS (
    SELECT playlist_id, max(listed_at) AS listed_at FROM playlist_pages GROUP BY playlist_id
), attempts AS (
    SELECT playlist_id, listed_at, page_no, CASE WHEN json_valid(body) THEN body END AS body
    FROM playlist_pages JOIN listings USING (playlist_id, listed_at)
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no ORDER BY page_id DESC) = 1
), needed AS (
    SELECT playlist_id, 0 AS page_no FROM listings
    UNION ALL
    SELECT playlist_id, page_no + 1 FROM needed JOIN attempts a USING (playlist_id, page_no)
    WHERE json_type(body, '$.nextPageToken') = 'VARCHAR' AND (body ->> '$.nextPageToken') <> ''
        AND 5 > (
            SELECT count(*) FROM playlist_items i
            WHERE (i.playlist_id, i.listed_at) = (a.playlist_id, a.listed_at)
                AND i.page_no <= a.page_no)
), needs AS (
    SELECT 'handle' AS kind, channel_handle AS target FROM handle_list
    UNION ALL SELECT 'playlist', playlist_id FROM due
    UNION ALL SELECT 'video', url FROM playlist_page_limit JOIN due USING (playlist_id)
), answers AS (
    SELECT 'handle' AS kind, handle AS target, arg_max(fetched_at, response_id) AS answered_at,
        CASE WHEN NOT arg_max(valid, response_id) THEN 'invalid' END AS fault
    FROM channel_parse GROUP BY handle
    UNION ALL
    SELECT 'playlist', playlist_id, l.listed_at,
        max(CASE WHEN json_type(body, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'incomplete' END)
    FROM listings l JOIN needed USING (playlist_id) LEFT JOIN attempts USING (playlist_id, page_no)
    GROUP BY playlist_id, l.listed_at
    UNION ALL
    SELECT 'video', url, fetched_at, CASE WHEN NOT valid THEN 'invalid' END FROM latest_fetches
)
SELECT kind, target,
    CASE WHEN answered_at IS NULL THEN 'missing'
        WHEN fault IS NOT NULL THEN fault
        WHEN answered_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' THEN 'outdated' END AS reason,
    answered_at, count(*) AS needed_by
FROM needs LEFT JOIN answers USING (kind, target)
WHERE target <> '' AND reason IS NOT NULL GROUP BY ALL
