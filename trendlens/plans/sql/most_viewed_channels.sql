WITH latest AS $latest_rows, winners AS (
    SELECT dataset, channel_title, sum(views)::BIGINT AS total_views,
           row_number() OVER (PARTITION BY dataset ORDER BY sum(views) DESC, channel_title) AS channel_rank
    FROM latest
    GROUP BY dataset, channel_title
    QUALIFY channel_rank <= 20
), spans AS (
    SELECT dataset, channel_title, min(day) AS start_date, max(day) AS end_date FROM snapshots GROUP BY ALL
)
SELECT w.dataset, channel_rank, w.channel_title AS channel_name, start_date, end_date, total_views,
       row_number() OVER (PARTITION BY w.dataset, channel_rank ORDER BY views DESC, video_id) AS position,
       video_id, views
FROM winners w
JOIN spans s ON s.dataset = w.dataset AND s.channel_title IS NOT DISTINCT FROM w.channel_title
JOIN latest l ON l.dataset = w.dataset AND l.channel_title IS NOT DISTINCT FROM w.channel_title
