WITH answers AS (
    SELECT response_id, handle,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.items[0]') END AS item
    FROM channel_responses
), known AS (
    SELECT *, item ->> '$.contentDetails.relatedPlaylists.uploads' AS playlist FROM answers
    WHERE json_type(item, '$.contentDetails.relatedPlaylists.uploads') = 'VARCHAR'
), entries AS (
    SELECT 'handle' AS lookup_by, handle AS lookup_value, playlist, response_id FROM known
    UNION ALL
    SELECT 'channel_id', item ->> '$.id', playlist, response_id FROM known
    WHERE json_type(item, '$.id') = 'VARCHAR'
)
SELECT lookup_by, lookup_value, arg_max(playlist, response_id) AS uploads_playlist_id,
    max(response_id) AS response_id
FROM entries GROUP BY lookup_by, lookup_value
