-- uses: video_parse
WITH readings AS (
    SELECT video_id, fetched_at, arg_max(view_count, fetch_id) AS view_count
    FROM video_parse WHERE valid AND view_count > 0 GROUP BY ALL
)
SELECT *, lag(fetched_at) OVER w AS previous_at, view_count - lag(view_count) OVER w AS views_gained,
    views_gained / ((epoch_us(fetched_at) - epoch_us(previous_at)) / 3.6e9) AS views_per_hour
FROM readings WINDOW w AS (PARTITION BY video_id ORDER BY fetched_at)
