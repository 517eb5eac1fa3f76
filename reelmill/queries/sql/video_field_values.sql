-- One row per payload that is an object and field, with the field's text and its problem.
-- uses: video_documents
WITH rules (field, json_key, fallback_key, kind, required, nullable) AS (
    VALUES
        ('video_id', 'id', NULL, 'text', true, false),
        ('title', 'title', NULL, 'text', false, false),
        ('channel', 'channel', 'uploader', 'text', false, false),
        ('channel_id', 'channel_id', 'uploader_id', 'text', false, false),
        ('duration_seconds', 'duration', NULL, 'count', false, true),
        ('view_count', 'view_count', NULL, 'count', false, true),
        ('like_count', 'like_count', NULL, 'count', false, true),
        ('comment_count', 'comment_count', NULL, 'count', false, true),
        ('upload_date', 'upload_date', NULL, 'date', true, false),
        ('description', 'description', NULL, 'text', false, false),
        ('tags', 'tags', NULL, 'texts', false, true),
        ('webpage_url', 'webpage_url', NULL, 'text', false, false)
), found AS (
    SELECT fetch_id, position, rules.*,
        CASE WHEN fallback_key IS NOT NULL
                AND coalesce(json_extract(doc, json_key)::VARCHAR, 'null') IN ('null', '""')
            THEN json_extract(doc, fallback_key) ELSE json_extract(doc, json_key) END AS raw
    FROM video_documents, rules WHERE json_type(doc) = 'OBJECT'
)
SELECT fetch_id, position, field, raw ->> '$' AS content,
    CASE
        WHEN raw IS NULL THEN CASE WHEN required THEN 'missing' END
        WHEN json_type(raw) = 'NULL' THEN CASE WHEN NOT nullable THEN 'null' END
        WHEN kind = 'text' AND json_type(raw) = 'VARCHAR' THEN NULL
        WHEN kind = 'count' AND regexp_full_match(raw, '"[0-9]+"|-?[0-9]+(\.0)?')
            AND TRY_CAST(content AS BIGINT) IS NOT NULL THEN NULL
        WHEN kind = 'date' AND regexp_full_match(raw, '"[0-9]{8}"')
            AND year(try_strptime(content, '%Y%m%d')) > 0 THEN NULL
        WHEN kind = 'texts' AND json_type(raw) = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(raw, '$[*]')) THEN NULL
        ELSE 'malformed'
    END AS problem
FROM found
