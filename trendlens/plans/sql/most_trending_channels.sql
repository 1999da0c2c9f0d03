WITH entries AS (
    SELECT dataset, channel_title, video_id, title, count(*) AS trending_days,
           (sum(count(*)) OVER (PARTITION BY dataset, channel_title))::BIGINT AS total_trending_days
    FROM snapshots
    GROUP BY dataset, channel_title, video_id, title
)
SELECT dataset,
       dense_rank() OVER (PARTITION BY dataset ORDER BY total_trending_days DESC, channel_title) AS channel_rank,
       channel_title AS channel_name, total_trending_days,
       row_number() OVER (
           PARTITION BY dataset, channel_title ORDER BY trending_days DESC, video_id, title
       ) AS position,
       video_id, title AS video_title, trending_days
FROM entries
QUALIFY channel_rank <= 10
