WITH labelled AS (
    SELECT v.*, coalesce(strftime(upload_date, '%Y-%m'), 'unknown') AS month_label,
        CASE WHEN duration_seconds > 120 THEN '121+' WHEN duration_seconds > 60 THEN '61-120'
            WHEN duration_seconds > 15 THEN '16-60' WHEN duration_seconds > 0 THEN '1-15'
            ELSE 'unknown' END AS band,
        CASE WHEN lang <> 'all' THEN lang ELSE 'unknown' END AS spoken
    FROM video_metadata v LEFT JOIN transcripts USING (video_id)
)
SELECT coalesce(month_label, 'all') AS upload_month, coalesce(band, 'all') AS length_band,
    coalesce(spoken, 'all') AS lang, count(*) AS videos,
    count(DISTINCT nullif(channel_id, '')) AS creators,
    sum(coalesce(view_count, 0))::BIGINT AS total_views,
    sum(coalesce(like_count, 0) + coalesce(comment_count, 0))::BIGINT AS reactions,
    CASE WHEN total_views > 0 THEN reactions / total_views END AS engagement_rate
FROM labelled GROUP BY CUBE (month_label, band, spoken) HAVING count(*) > 0
