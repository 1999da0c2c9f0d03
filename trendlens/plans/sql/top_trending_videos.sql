WITH winners AS (
    SELECT dataset, video_id, count(*) AS appearances,
           row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, video_id) AS video_rank
    FROM snapshots
    WHERE video_id IS NOT NULL
    GROUP BY dataset, video_id
    QUALIFY video_rank <= 10
)
SELECT dataset, video_rank, video_id, appearances,
       first_value(title) OVER history AS title, first_value(description) OVER history AS description,
       first_value(views) OVER history AS latest_views, first_value(likes) OVER history AS latest_likes,
       first_value(dislikes) OVER history AS latest_dislikes,
       row_number() OVER history AS position, day, views, likes, dislikes
FROM snapshots JOIN winners USING (dataset, video_id)
WINDOW history AS (
    PARTITION BY dataset, video_id
    ORDER BY day DESC, views DESC, likes DESC, dislikes DESC, title DESC, description DESC
)
