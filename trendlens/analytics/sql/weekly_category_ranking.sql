WITH totals AS (
    SELECT dataset, week_start, category_id, count(*) AS pairs, count(DISTINCT video_id) AS videos,
           sum(growth)::BIGINT AS total_views
    FROM $weekly_video_growth
    GROUP BY ALL
)
SELECT dataset, week_start, row_number() OVER standing AS category_rank, category_id, category_name,
       pairs, videos, total_views, first_value(total_views) OVER standing - total_views AS behind_winner
FROM totals LEFT JOIN categories ON region = dataset[:2] AND category_key = category_id::VARCHAR
WINDOW standing AS (PARTITION BY dataset, week_start ORDER BY total_views DESC, category_id)
