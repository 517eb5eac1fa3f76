-- uses: video_documents, video_field_values
SELECT fetch_id, field, problem, url
FROM video_field_values JOIN video_documents USING (fetch_id, position)
WHERE position = -1 AND problem IS NOT NULL
UNION ALL
SELECT fetch_id, 'body', CASE WHEN no_body THEN 'null' ELSE 'malformed' END, url
FROM video_documents WHERE position = -1 AND json_type(doc) IS DISTINCT FROM 'OBJECT'
