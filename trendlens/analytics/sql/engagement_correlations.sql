WITH videos AS (
    SELECT DISTINCT ON (dataset, video_id) dataset, category_id, views, likes, dislikes
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL
      AND views IS NOT NULL AND likes IS NOT NULL AND dislikes IS NOT NULL
    ORDER BY day DESC, views DESC, likes DESC, dislikes DESC, category_id DESC
), pairs (dataset, category_id, counter_a, counter_b, a, b) AS (
    SELECT dataset, category_id, 'views', 'likes', views, likes FROM videos
    UNION ALL SELECT dataset, category_id, 'views', 'dislikes', views, dislikes FROM videos
    UNION ALL SELECT dataset, category_id, 'likes', 'dislikes', likes, dislikes FROM videos
), ranked AS (
    SELECT *, (rank() OVER (pair ORDER BY a) + count(*) OVER (pair ORDER BY a)) / 2 AS rank_a,
           (rank() OVER (pair ORDER BY b) + count(*) OVER (pair ORDER BY b)) / 2 AS rank_b
    FROM pairs WINDOW pair AS (PARTITION BY dataset, category_id, counter_a, counter_b)
)
SELECT dataset, category_id, counter_a, counter_b, count(*) AS videos,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN if(abs(corr(a, b)) <= 1e-9, 0, corr(a, b)) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN if(abs(corr(rank_a, rank_b)) <= 1e-9, 0, corr(rank_a, rank_b)) END AS spearman
FROM ranked
GROUP BY dataset, category_id, counter_a, counter_b
