-- uses: spoken_segments
WITH texts AS (
    SELECT video_id, segment_id, first(trimmed ORDER BY position) AS trimmed
    FROM spoken_segments WHERE result_id IS NULL AND text IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT id, video_id, unnest(segment_ids) AS segment_id,
        generate_subscripts(segment_ids, 1) AS place
    FROM transcript_chunks
), found AS (
    SELECT id, string_agg(trimmed, ' ' ORDER BY place) AS joined, count(*) - count(trimmed) AS missing
    FROM wanted LEFT JOIN texts USING (video_id, segment_id) GROUP BY id
)
SELECT id, video_id, start_time, lang,
    CASE WHEN coalesce(missing, 0) = 0 THEN coalesce(joined, '') END AS text,
    coalesce(missing, 0)::INT AS missing_segments
FROM transcript_chunks LEFT JOIN found USING (id) LEFT JOIN transcripts USING (video_id)
