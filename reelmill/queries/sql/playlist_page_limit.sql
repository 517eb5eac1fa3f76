-- uses: playlist_items
SELECT playlist_id, position, page_no, video_id, title, url
FROM playlist_items i
WHERE listed_at = (SELECT max(listed_at) FROM playlist_pages p WHERE p.playlist_id = i.playlist_id)
QUALIFY min(position) OVER (PARTITION BY playlist_id, page_no) < 5
