-- uses: video_documents
WITH bodies AS (
    SELECT fetch_id, doc, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
        count(*) OVER (PARTITION BY fetch_day) AS that_day
    FROM video_documents WHERE position = -1 AND json_type(doc) = 'OBJECT'
), members AS (
    SELECT fetch_id, fetch_day, that_day, unnest(json_keys(doc)) AS json_key,
        unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM bodies
), counted AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY fetch_id, json_key)
)
SELECT fetch_day, json_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS payloads, count(*) / max(that_day) AS share
FROM counted GROUP BY ALL
