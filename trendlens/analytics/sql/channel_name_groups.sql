WITH RECURSIVE names AS (
    SELECT channel_title, count(*) AS trending_days FROM snapshots WHERE channel_title IS NOT NULL GROUP BY ALL
), uses AS (
    SELECT DISTINCT video_id, channel_title FROM snapshots WHERE length(video_id) = 11 AND channel_title IS NOT NULL
), reachable AS (
    SELECT channel_title, channel_title AS other FROM names
    UNION
    SELECT r.channel_title, b.channel_title
    FROM reachable r JOIN uses a ON a.channel_title = r.other JOIN uses b ON b.video_id = a.video_id
)
SELECT n.*, first(other ORDER BY o.trending_days DESC, other) AS main_name, count(*) AS group_names,
       sum(o.trending_days)::BIGINT AS group_days
FROM names n
JOIN reachable r ON r.channel_title = n.channel_title
JOIN names o ON o.channel_title = r.other
GROUP BY ALL
