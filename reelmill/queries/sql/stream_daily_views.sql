-- uses: video_parse
WITH marked AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
        row_number() OVER (PARTITION BY fetch_day, channel_id, video_id ORDER BY view_count DESC) AS n
    FROM video_parse WHERE valid
)
SELECT fetch_day, channel_id, count(*) AS snapshots, count(DISTINCT video_id) AS videos,
    (sum(view_count) FILTER (n = 1))::BIGINT AS peak_views, max(fetched_at) AS last_fetched_at
FROM marked GROUP BY ALL
