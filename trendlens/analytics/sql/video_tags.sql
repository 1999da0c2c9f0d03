-- Each video's tags over all its rows, once each.
SELECT DISTINCT video_id, unnest(tag_set) AS tag FROM snapshots WHERE video_id IS NOT NULL
