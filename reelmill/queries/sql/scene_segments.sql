-- uses: usable_vectors
WITH steps AS (
    SELECT video_id, id, timestamp_sec,
        list_cosine_similarity(u.vector, lag(u.vector) OVER w) AS likeness
    FROM usable_vectors u JOIN video_frames USING (id, video_id) WHERE collection = 'video_frames'
    WINDOW w AS (PARTITION BY video_id ORDER BY timestamp_sec, id)
), numbered AS (
    SELECT *, count(*) FILTER (likeness < 0.8)
        OVER (PARTITION BY video_id ORDER BY timestamp_sec, id) AS cuts
    FROM steps
)
SELECT video_id, cuts::INT AS scene_no, min(timestamp_sec) AS start_sec, max(timestamp_sec) AS end_sec,
    count(*) AS frames, first(id ORDER BY timestamp_sec, id) AS first_frame_id
FROM numbered GROUP BY ALL
