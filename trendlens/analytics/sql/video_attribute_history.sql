WITH daily AS (
    SELECT DISTINCT ON (dataset, video_id, day) dataset, video_id, day, title, channel_title, category_id
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL
    ORDER BY views DESC, title DESC, channel_title DESC, category_id DESC
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, video_id ORDER BY day) - row_number() OVER (
               PARTITION BY dataset, video_id, title, channel_title, category_id ORDER BY day
           ) AS island
    FROM daily
)
SELECT dataset, video_id, row_number() OVER versions AS version, title, channel_title, category_id,
       min(day) AS valid_from, lead(min(day)) OVER versions AS valid_to, count(*) AS days_seen
FROM islands
GROUP BY dataset, video_id, title, channel_title, category_id, island
WINDOW versions AS (PARTITION BY dataset, video_id ORDER BY min(day))
