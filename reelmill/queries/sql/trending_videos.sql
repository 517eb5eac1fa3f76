-- uses: video_parse
WITH closing AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS chart_day
    FROM video_parse WHERE valid AND view_count > 0
    QUALIFY row_number() OVER (PARTITION BY video_id, chart_day ORDER BY fetched_at DESC, fetch_id DESC) = 1
), gains AS (
    SELECT *, view_count - lag(view_count) OVER w AS views_gained,
        views_gained / ((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 3.6e9)
            AS views_per_hour
    FROM closing WINDOW w AS (PARTITION BY video_id ORDER BY chart_day)
)
SELECT chart_day,
    (row_number() OVER (PARTITION BY chart_day ORDER BY views_per_hour DESC, video_id))::INT AS rank,
    video_id, title, channel_id, views_gained, views_per_hour
FROM gains WHERE views_gained > 0 QUALIFY rank <= 20
