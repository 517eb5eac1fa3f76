-- uses: spoken_arrays, spoken_segments
WITH steps AS (
    SELECT *, lag(end_time) OVER w AS end_before, lag(trimmed) OVER w AS text_before
    FROM spoken_segments WHERE result_id IS NULL
    WINDOW w AS (PARTITION BY video_id ORDER BY position)
), measures AS (
    SELECT video_id, count(position)::INT AS segment_count, coalesce(sum(words), 0)::BIGINT AS words,
        sum(greatest(end_time - start_time, 0)) AS speech_seconds,
        60 * sum(words) / nullif(speech_seconds, 0) AS words_per_minute,
        (count(*) FILTER (end_time < start_time))::INT AS backward_segments,
        (count(*) FILTER (start_time < end_before))::INT AS overlapping_segments,
        (count(*) FILTER (trimmed = text_before AND trimmed <> ''))::INT AS repeated_segments
    FROM spoken_arrays a LEFT JOIN steps USING (video_id)
    WHERE a.result_id IS NULL AND timed GROUP BY video_id
)
SELECT t.video_id, lang, m.* EXCLUDE (video_id)
FROM transcripts t LEFT JOIN measures m ON t.video_id = m.video_id
