-- The cosine of every usable request with every usable point of its collection.
-- uses: usable_vectors
SELECT collection, r.request_id, p.id, p.video_id,
    list_dot_product(r.vector, p.vector) / (r.norm * p.norm) AS score
FROM usable_vectors r JOIN usable_vectors p USING (collection)
WHERE r.request_id IS NOT NULL AND p.id IS NOT NULL
