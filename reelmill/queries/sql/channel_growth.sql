-- uses: channel_parse
WITH closing AS (
    SELECT id AS channel_id,
        date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start, view_count,
        CASE WHEN NOT hidden_subscriber_count THEN subscriber_count END AS subscriber_count
    FROM channel_parse WHERE valid
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT *, view_count - lag(view_count) OVER w AS views_gained,
    subscriber_count - lag(subscriber_count) OVER w AS subscribers_gained,
    CASE WHEN lag(subscriber_count) OVER w > 0
        THEN subscribers_gained / lag(subscriber_count) OVER w END AS subscriber_growth
FROM closing WINDOW w AS (PARTITION BY channel_id ORDER BY week_start)
