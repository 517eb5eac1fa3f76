-- uses: usable_vectors
SELECT id, video_id, norm, [(x / norm)::FLOAT FOR x IN vector] AS vector
FROM usable_vectors WHERE collection = 'video_frames' AND id IS NOT NULL
