-- uses: measured_vectors
SELECT collection, id, video_id, request_id, vector, norm FROM measured_vectors WHERE problem IS NULL
