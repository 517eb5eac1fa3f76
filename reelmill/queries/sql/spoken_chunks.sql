-- The chunks of all valid segment arrays, under budgets of 100 and of 200 words.
-- uses: spoken_segments
WITH counts AS (
    SELECT result_id, video_id, list([words] ORDER BY position) AS sizes,
        unnest([100, 200]) AS budget
    FROM spoken_segments WHERE valid GROUP BY result_id, video_id
), numbered AS (
    -- The state is the current chunk's words, followed by each segment's chunk number.
    SELECT result_id, video_id, budget, list_reduce(sizes, lambda state, size:
        CASE WHEN len(state) = 1 THEN [size[1], 0]
            WHEN state[1] + size[1] > budget THEN size || state[2:] || [state[-1] + 1]
            ELSE [state[1] + size[1]] || state[2:] || [state[-1]] END, [0]) AS numbers
    FROM counts
), chunks AS (
    SELECT budget, s.result_id, numbers[position + 2] AS chunk_no, s.video_id,
        first(start_time ORDER BY position) AS start_time,
        last(end_time ORDER BY position) AS end_time,
        list(segment_id ORDER BY position) AS segment_ids,
        string_agg(trimmed, ' ' ORDER BY position) AS text, sum(words)::INT AS words
    FROM spoken_segments s
    JOIN numbered n ON s.video_id = n.video_id AND s.result_id IS NOT DISTINCT FROM n.result_id
    GROUP BY ALL
), hashed AS (
    SELECT *, sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(video_id || ':' || start_time)) AS h
    FROM chunks
)
SELECT * EXCLUDE (h),
    (h[1:12] || '5' || h[14:16] || printf('%x', 8 | (('0x' || h[17])::INT & 3)) || h[18:32])
        ::UUID::VARCHAR AS id
FROM hashed
