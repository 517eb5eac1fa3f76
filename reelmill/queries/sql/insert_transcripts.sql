-- uses: spoken_arrays
WITH good AS (
    SELECT * FROM spoken_arrays WHERE valid AND result_id IS NOT NULL
), judged AS (
    SELECT DISTINCT result_id, video_id, CASE
        WHEN result_id NOT IN (SELECT result_id FROM good) THEN 'invalid'
        WHEN video_id NOT IN (SELECT video_id FROM video_metadata) THEN 'unknown_video'
        WHEN video_id IN (SELECT video_id FROM transcripts) THEN 'already_stored'
        WHEN result_id NOT IN (SELECT min(result_id) FROM good GROUP BY video_id) THEN 'duplicate'
        ELSE 'inserted' END AS outcome
    FROM speech_results
)
SELECT j.*, full_text, lang, len(parts)::INT AS segment_count, model_name,
    CASE WHEN outcome = 'inserted' THEN TIMESTAMPTZ '2024-01-08 00:00:00+00' END AS transcribed_at
FROM judged j LEFT JOIN good g ON j.result_id = g.result_id AND outcome = 'inserted'
