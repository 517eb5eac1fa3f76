WITH uploads AS (
    SELECT channel_id, upload_date,
        count(*) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS in_week,
        nullif(upload_date - lag(upload_date) OVER by_day, 0) AS pause
    FROM video_metadata WHERE channel_id <> '' AND upload_date IS NOT NULL
    WINDOW by_day AS (PARTITION BY channel_id ORDER BY upload_date)
)
SELECT channel_id, count(*) AS uploads, count(DISTINCT upload_date) AS upload_days,
    avg(pause) AS mean_pause_days, max(pause)::INT AS longest_pause_days,
    (DATE '2024-01-08' - max(upload_date))::INT AS days_since_upload,
    max(in_week) AS busiest_period, max(in_week) > 5 AS outruns_ingestion
FROM uploads GROUP BY channel_id
