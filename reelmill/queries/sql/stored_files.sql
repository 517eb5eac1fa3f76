-- The files that lie directly in the video folder, with the video that each names.
SELECT regexp_extract(uri, '^data/videos/([^/]*)\.mp4$', 1) AS video_id, uri, size_bytes, modified_at
FROM media_files WHERE regexp_full_match(uri, 'data/videos/[^/]*\.mp4')
