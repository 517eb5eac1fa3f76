-- uses: spoken_segments
SELECT result_id, position, video_id, lang, segment_id, start_time, end_time, text, words
FROM spoken_segments WHERE valid AND result_id IS NOT NULL
