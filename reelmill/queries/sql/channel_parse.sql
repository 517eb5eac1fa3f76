WITH items AS (
    SELECT DISTINCT response_id, fetched_at, handle,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.items[0]') END AS item
    FROM channel_responses
), raw AS (
    SELECT *,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN json_extract(item, [
            '$.id', '$.snippet.title', '$.snippet.description', '$.snippet.customUrl',
            '$.snippet.publishedAt', '$.snippet.thumbnails.default.url',
            '$.contentDetails.relatedPlaylists.uploads'
        ])] AS texts,
        [CASE WHEN regexp_full_match(v, '"[0-9]+"|-?[0-9]+(\.0)?') THEN TRY_CAST(v ->> '$' AS BIGINT) END
            FOR v IN json_extract(item, [
                '$.statistics.viewCount', '$.statistics.subscriberCount', '$.statistics.videoCount'
            ])] AS counts,
        CASE json_extract(item, '$.statistics.hiddenSubscriberCount')::VARCHAR
            WHEN 'true' THEN true WHEN 'false' THEN false END AS hidden
    FROM items
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(texts[5], '[\d-]{10}T[\d:]{8}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST(texts[5] AS TIMESTAMPTZ) END AS published_at
    FROM raw
), good AS (
    SELECT * FROM timed
    WHERE list_count(texts) = 7 AND list_count(counts) = 3
        AND hidden IS NOT NULL AND published_at IS NOT NULL
)
SELECT i.response_id, i.fetched_at, g.response_id IS NOT NULL AS valid, texts[1] AS id, i.handle,
    texts[2] AS title, texts[3] AS description, texts[4] AS custom_url, published_at,
    texts[6] AS thumbnail_url, counts[1] AS view_count, counts[2] AS subscriber_count,
    hidden AS hidden_subscriber_count, counts[3] AS video_count, texts[7] AS uploads_playlist_id
FROM items i LEFT JOIN good g ON i.response_id = g.response_id
