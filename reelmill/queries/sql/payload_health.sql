-- uses: channel_parse, video_parse, insert_transcripts
WITH pages AS (
    SELECT page_id, listed_at,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.items') END AS items
    FROM playlist_pages
), judged (source, id, landed, sound) AS (
    SELECT 'channel_responses', response_id, fetched_at, valid FROM channel_parse
    UNION
    SELECT 'video_infos', fetch_id, fetched_at, valid FROM video_parse
    UNION
    SELECT 'speech_results', result_id, finished_at, outcome <> 'invalid'
    FROM speech_results JOIN insert_transcripts USING (result_id)
    UNION
    SELECT 'playlist_pages', page_id, listed_at, json_type(items) = 'ARRAY' AND len([
        item FOR item IN json_extract(items, '$[*]')
        IF json_type(item, ['$.contentDetails.videoId', '$.snippet.title']) = ['VARCHAR', 'VARCHAR']
    ]) = json_array_length(items)
    FROM pages
)
SELECT source, make_timestamp(epoch_us(landed))::DATE AS landing_day, count(*) AS records,
    count(*) FILTER (sound IS NOT true) AS faulty, faulty / records AS faulty_share
FROM judged GROUP BY source, landing_day
