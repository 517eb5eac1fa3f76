-- The last fetch of each URL, and whether a fully processed video has that URL.
-- uses: video_parse
SELECT *, EXISTS (
    SELECT 1 FROM video_metadata v JOIN transcripts USING (video_id)
    WHERE v.webpage_url = p.url AND frames_processed_at IS NOT NULL
) AS processed
FROM video_parse p QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
