WITH pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.items[*]') END AS items
    FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY playlist_id, listed_at, page_no ORDER BY page_id DESC) = 1
), spread AS (
    SELECT playlist_id, listed_at, page_no, unnest(items) AS item,
        generate_subscripts(items, 1) AS place
    FROM pages
)
SELECT playlist_id, listed_at,
    (row_number() OVER (PARTITION BY playlist_id, listed_at ORDER BY page_no, place) - 1)::INT
        AS position,
    page_no, item ->> '$.contentDetails.videoId' AS video_id, item ->> '$.snippet.title' AS title,
    'https://video.example.com/watch?v=' || video_id AS url
FROM spread
WHERE json_type(item, '$.contentDetails.videoId') = 'VARCHAR'
    AND json_type(item, '$.snippet.title') = 'VARCHAR'
