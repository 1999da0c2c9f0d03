WITH damaged AS (
    SELECT dataset, video_id, channel_title, title, count(*) AS snapshots
    FROM snapshots
    WHERE video_id IS NULL OR length(video_id) <> 11
    GROUP BY ALL
)
SELECT d.*, count(DISTINCT s.video_id) AS candidates,
       CASE WHEN count(DISTINCT s.video_id) = 1 THEN max(s.video_id) END AS recovered_video_id
FROM damaged d
LEFT JOIN snapshots s ON s.channel_title = d.channel_title AND s.title = d.title AND length(s.video_id) = 11
GROUP BY ALL
