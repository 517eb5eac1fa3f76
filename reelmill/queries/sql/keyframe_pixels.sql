-- uses: keyframe_plan
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frame_idx) - 1 AS n FROM keyframe_plan
)
SELECT video_id, frame_idx, (n // 32)::INT AS batch_no, (n - 32 * batch_no)::INT AS batch_slot,
    width, height,
    unhex(regexp_replace(
        hex(pixels[frame_idx * 3 * width * height + 1 : (frame_idx + 1) * 3 * width * height]),
        '(..)(..)(..)', '\3\2\1', 'g')) AS rgb
FROM numbered JOIN media_files ON uri = 'data/videos/' || video_id || '.mp4'
