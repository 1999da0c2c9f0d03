SELECT DISTINCT dataset, channel_title, day,
       count(*) OVER (PARTITION BY dataset, channel_title, day) AS snapshots,
       count(*) OVER channel_week AS snapshots_7d,
       count(DISTINCT video_id) OVER channel_week AS videos_7d,
       count(*) OVER channel_week / count(*) OVER dataset_week AS share_7d
FROM snapshots
WHERE day IS NOT NULL
WINDOW channel_week AS (PARTITION BY dataset, channel_title ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       dataset_week AS (PARTITION BY dataset ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
