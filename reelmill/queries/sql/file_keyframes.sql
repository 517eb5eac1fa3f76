-- The key frames of every sound file in the video folder, whether or not its video is queued.
WITH files AS MATERIALIZED (
    SELECT uri[len('data/videos/') + 1 : -len('.mp4') - 1] AS video_id, fps, frame_count, width, height,
        octet_length(pixels) AS bytes
    FROM media_files
    WHERE uri LIKE 'data/videos/%.mp4' AND isfinite(fps) AND fps * 3 >= 1
        AND width >= 1 AND height >= 1 AND frame_count >= 1 AND pixels IS NOT NULL
), picked AS (
    SELECT video_id, fps, unnest(range(
        0, least(frame_count, bytes // (3::HUGEINT * width * height))::BIGINT, floor(fps * 3)::BIGINT
    )) AS frame_idx
    FROM files
), hashed AS (
    SELECT video_id, frame_idx, frame_idx / fps AS timestamp_sec,
        sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode(video_id || ':' || timestamp_sec)) AS h
    FROM picked
)
SELECT * EXCLUDE (h),
    (h[1:12] || '5' || h[14:16] || printf('%x', 8 | (('0x' || h[17])::INT & 3)) || h[18:32])
        ::UUID::VARCHAR AS id
FROM hashed
