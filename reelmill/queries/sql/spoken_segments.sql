-- uses: spoken_arrays
SELECT *, len(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+'))::INT AS words,
    regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
FROM (
    SELECT result_id, video_id, lang, valid, generate_subscripts(parts, 1)::INT - 1 AS position,
        unnest(parts, recursive := true)
    FROM spoken_arrays
)
