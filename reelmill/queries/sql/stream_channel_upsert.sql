-- uses: channel_parse
WITH winners AS (
    SELECT p.* EXCLUDE (response_id, fetched_at, valid), fetched_at AS ingested_at,
        videos_last_processed, response_id
    FROM channel_parse p LEFT JOIN channels c ON c.id = p.id
    WHERE valid AND (c.ingested_at > fetched_at) IS NOT true
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM channels WHERE id NOT IN (SELECT id FROM winners)
