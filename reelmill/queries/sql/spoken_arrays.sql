-- The segment arrays of speech results and (with result_id null) of stored transcripts.
WITH bodies AS (
    SELECT DISTINCT result_id, video_id, model_name,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM speech_results
), arrays AS (
    SELECT result_id, video_id, model_name, doc ->> '$.text' AS full_text,
        doc ->> '$.language' AS lang, json_extract(doc, '$.segments') AS raw
    FROM bodies
    WHERE json_type(doc, '$.text') = 'VARCHAR' AND json_type(doc, '$.language') = 'VARCHAR'
    UNION ALL
    SELECT NULL, video_id, model_name, full_text, lang,
        CASE WHEN json_valid(segments) THEN segments::JSON END
    FROM transcripts
), typed AS (
    SELECT * EXCLUDE (raw), [{
        'segment_id': CASE WHEN regexp_full_match(json_extract(s, '$.id'), '-?[0-9]+(\.0)?')
            THEN TRY_CAST(s ->> '$.id' AS INT) END,
        'start_time': TRY_CAST(json_extract(s, '$.start')::VARCHAR AS DOUBLE),
        'end_time': TRY_CAST(json_extract(s, '$.end')::VARCHAR AS DOUBLE),
        'text': CASE WHEN json_type(s, '$.text') = 'VARCHAR' THEN s ->> '$.text' END
    } FOR s IN json_extract(raw, '$[*]')] AS parts
    FROM arrays WHERE json_type(raw) = 'ARRAY'
)
SELECT *,
    len([s FOR s IN parts IF s.start_time + s.end_time IS NULL OR s.text IS NULL]) = 0 AS timed,
    timed AND len([s FOR s IN parts IF s.segment_id IS NULL]) = 0 AS valid
FROM typed
