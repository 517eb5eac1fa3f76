-- uses: video_parse
WITH readings AS (
    SELECT * FROM video_parse WHERE valid AND title <> ''
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY video_id, fetched_at)
), compared AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (PARTITION BY video_id ORDER BY fetched_at) AS opens
    FROM readings
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY video_id ORDER BY fetched_at))::INT AS version_no
    FROM compared
)
SELECT video_id, version_no, title, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY video_id ORDER BY version_no) AS valid_to,
    count(*) AS snapshots, arg_min(view_count, fetched_at) AS first_views,
    arg_max(view_count, fetched_at) AS last_views
FROM numbered GROUP BY video_id, version_no, title
