-- uses: measured_vectors
SELECT collection, id, video_id, coalesce(m.problem, 'not_unit') AS problem,
    len(vector)::INT AS vector_size,
    CASE WHEN m.problem IS NULL OR m.problem = 'zero' THEN m.norm END AS norm
FROM measured_vectors m WHERE id IS NOT NULL AND (m.problem IS NOT NULL OR abs(m.norm - 1) > 0.01)
