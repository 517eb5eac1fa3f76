SELECT f.id AS frame_id, f.video_id, timestamp_sec, c.id AS chunk_id, start_time, end_time,
    count(c.id) OVER (PARTITION BY f.id) AS covering_chunks
FROM video_frames f LEFT JOIN transcript_chunks c
    ON c.video_id = f.video_id AND start_time <= timestamp_sec AND timestamp_sec < end_time
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY start_time DESC, c.id) = 1
