-- uses: video_documents, video_records
SELECT d.fetch_id, url, fetched_at, video_id IS NOT NULL AS valid, r.* EXCLUDE (fetch_id, position)
FROM video_documents d
LEFT JOIN video_records r ON d.fetch_id = r.fetch_id AND d.position = r.position
WHERE d.position = -1
