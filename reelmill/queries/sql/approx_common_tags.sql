-- uses: video_tags
SELECT date_trunc('quarter', upload_date)::DATE AS quarter_start, tag, count(*) AS videos,
    (sum(count(*)) OVER (PARTITION BY quarter_start))::BIGINT AS tag_uses
FROM video_tags JOIN video_metadata USING (video_id) WHERE upload_date IS NOT NULL
GROUP BY quarter_start, tag QUALIFY 100 * videos >= tag_uses
