-- Every video payload: the bodies of single fetches (position -1) and the entries of dumps.
WITH fetches AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM video_infos
)
SELECT fetch_id, url, fetched_at, -1 AS position, body IS NULL AS no_body, parsed AS doc
FROM fetches WHERE kind = 'video'
UNION ALL
SELECT fetch_id, url, fetched_at, generate_subscripts(entries, 1)::INT - 1, false, unnest(entries)
FROM (SELECT *, json_extract(parsed, '$.entries[*]') AS entries FROM fetches WHERE kind = 'playlist')
