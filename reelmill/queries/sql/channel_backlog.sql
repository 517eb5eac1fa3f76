WITH staged AS (
    SELECT coalesce(channel_id, '') AS channel_id, duration_seconds, size_bytes,
        video_id IN (SELECT video_id FROM transcripts) AS transcribed,
        frames_processed_at IS NOT NULL AS framed
    FROM video_metadata LEFT JOIN media_files ON uri = 'data/videos/' || video_id || '.mp4'
)
SELECT channel_id, count(*) AS videos, count(*) FILTER (NOT transcribed) AS need_transcript,
    count(*) FILTER (NOT framed) AS need_frames,
    count(*) FILTER (transcribed AND framed) AS fully_processed,
    count(*) FILTER (NOT (transcribed AND framed) AND size_bytes IS NULL) AS blocked,
    coalesce(sum(duration_seconds) FILTER (NOT (transcribed AND framed)), 0)::BIGINT
        AS waiting_seconds,
    coalesce(sum(size_bytes), 0)::BIGINT AS stored_bytes
FROM staged GROUP BY channel_id
