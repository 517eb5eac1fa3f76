-- uses: save_video_metadata_job
WITH old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM video_metadata)
    UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE video_id)))
), new_cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE change)::VARCHAR FROM save_video_metadata_job)
    UNPIVOT INCLUDE NULLS (becomes FOR column_name IN (COLUMNS(* EXCLUDE video_id)))
)
SELECT column_name, count(*) AS compared,
    count(*) FILTER (was IS DISTINCT FROM becomes) AS changed,
    count(*) FILTER (coalesce(was, '') = '' AND becomes <> '') AS filled,
    count(*) FILTER (coalesce(becomes, '') = '' AND was <> '') AS erased
FROM old_cells JOIN new_cells USING (video_id, column_name)
GROUP BY column_name
