-- uses: video_documents, video_records
SELECT url, d.position,
    CASE WHEN video_id IS NULL THEN 'invalid' WHEN uri IS NULL THEN 'no_file' ELSE 'saved' END
        AS status,
    r.* EXCLUDE (fetch_id, position),
    CASE WHEN uri IS NOT NULL THEN 'data/videos/' || video_id || '.mp4' END AS storage_uri
FROM video_documents d
LEFT JOIN video_records r ON d.fetch_id = r.fetch_id AND d.position = r.position
LEFT JOIN media_files ON uri = 'data/tmp/' || video_id || '.mp4'
WHERE d.position < 20 AND json_type(doc) <> 'NULL'
    AND d.fetch_id IN (SELECT max(fetch_id) FROM video_infos WHERE kind = 'playlist' GROUP BY url)
