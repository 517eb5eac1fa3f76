-- uses: channel_parse
WITH latest AS (
    SELECT * FROM channel_parse WHERE handle <> ''
    QUALIFY response_id = max(response_id) OVER (PARTITION BY handle)
)
SELECT line_no, coalesce(h.channel_handle, '') AS channel_handle,
    CASE WHEN coalesce(h.channel_handle, '') = '' THEN 'blank'
        WHEN response_id IS NULL THEN 'no_response'
        WHEN NOT valid THEN 'invalid'
        WHEN line_no > min(line_no) OVER (PARTITION BY id) THEN 'duplicate'
        ELSE 'ok' END AS status,
    response_id, id AS channel_id
FROM handle_list h LEFT JOIN latest ON handle = h.channel_handle
