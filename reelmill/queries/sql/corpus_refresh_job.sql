-- uses: ingest_videos_job, spoken_arrays, chunk_transcripts, file_keyframes
WITH accepted AS (
    SELECT video_id, min(result_id) AS result_id FROM spoken_arrays
    WHERE valid AND video_id IN (SELECT video_id FROM ingest_videos_job)
        AND video_id NOT IN (SELECT video_id FROM transcripts)
    GROUP BY video_id
), new_chunks AS (
    SELECT DISTINCT id, video_id FROM chunk_transcripts JOIN accepted USING (video_id, result_id)
), new_frames AS (
    SELECT id, video_id FROM file_keyframes JOIN ingest_videos_job USING (video_id)
    WHERE frames_processed_at IS NULL
), chunks AS (
    SELECT video_id FROM new_chunks
    UNION ALL SELECT video_id FROM transcript_chunks WHERE id NOT IN (SELECT id FROM new_chunks)
), frames AS (
    SELECT video_id FROM new_frames
    UNION ALL SELECT video_id FROM video_frames WHERE id NOT IN (SELECT id FROM new_frames)
), standing AS (
    SELECT video_id, change = 'inserted' AS is_new, channel_id, view_count,
        CASE WHEN video_id IN (SELECT video_id FROM new_frames)
            THEN TIMESTAMPTZ '2024-01-08 00:00:00+00' ELSE frames_processed_at END
            AS frames_processed_at,
        video_id IN (SELECT video_id FROM transcripts UNION SELECT video_id FROM accepted)
            AS has_transcript,
        (SELECT count(*) FROM chunks c WHERE c.video_id = v.video_id) AS chunk_points,
        (SELECT count(*) FROM frames f WHERE f.video_id = v.video_id) AS frame_points
    FROM ingest_videos_job v
)
SELECT *, has_transcript AND frames_processed_at IS NOT NULL AS fully_processed FROM standing
