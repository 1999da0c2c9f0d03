WITH marked AS (
    SELECT *, video_id IS NOT NULL AND day = max(day) OVER (PARTITION BY dataset, video_id) AS is_latest
    FROM snapshots
)
SELECT dataset, channel_title, count(*) AS trending_days, count(DISTINCT video_id) AS videos,
       count(DISTINCT [video_id, title]) AS entries, min(day) AS start_date, max(day) AS end_date,
       (sum(views) FILTER (is_latest))::BIGINT AS total_views,
       row_number() OVER (PARTITION BY dataset ORDER BY total_views DESC, channel_title) AS views_rank,
       row_number() OVER (PARTITION BY dataset ORDER BY trending_days DESC, channel_title) AS days_rank
FROM marked
GROUP BY dataset, channel_title
