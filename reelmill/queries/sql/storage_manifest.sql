WITH named AS (
    SELECT *, regexp_extract(uri, '(?s)^(.*)/', 1) AS folder, regexp_extract(uri, '[^/]*$') AS name
    FROM media_files
)
SELECT uri, CASE WHEN starts_with(uri, 's3://') THEN 's3' ELSE 'local' END AS backend, folder,
    CASE WHEN ends_with(name, '.mp4') THEN left(name, -4)
        WHEN contains(name, '.') THEN split_part(name, '.', 1) END AS video_id,
    CASE WHEN ends_with(name, '.mp4') THEN 'mp4'
        WHEN contains(name, '.') THEN name[strpos(name, '.') + 1:] END AS ext,
    coalesce(folder = 'data/videos' AND ext = 'mp4', false) AS is_stored_video,
    size_bytes, modified_at,
    CASE WHEN frame_count > 0 AND fps > 0 AND isfinite(fps) THEN frame_count / fps END
        AS claimed_seconds,
    coalesce(CASE WHEN width >= 1 AND height >= 1
        THEN octet_length(pixels) // (3::HUGEINT * width * height) END, 0)::BIGINT AS frames_present
FROM named
