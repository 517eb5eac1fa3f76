-- uses: video_parse
SELECT video_id, count(*) AS records, min(fetch_id) AS kept_fetch_id,
    first(view_count ORDER BY fetch_id) AS kept_view_count,
    last(fetch_id ORDER BY fetched_at, fetch_id) AS newest_fetch_id,
    last(view_count ORDER BY fetched_at, fetch_id) AS newest_view_count,
    count(DISTINCT title) AS distinct_titles
FROM video_parse WHERE valid GROUP BY video_id HAVING count(*) > 1
