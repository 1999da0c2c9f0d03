WITH ordered AS (
    SELECT *, row_number() OVER (
               PARTITION BY dataset, video_id
               ORDER BY day DESC, views DESC, likes DESC, dislikes DESC, title DESC, description DESC
           ) AS place
    FROM snapshots
    WHERE video_id IS NOT NULL
)
SELECT dataset, video_id, count(*) AS appearances, min(day) AS first_day, max(day) AS last_day,
       first(title ORDER BY place) AS title, first(description ORDER BY place) AS description,
       first(views ORDER BY place) AS latest_views,
       list({'day': day, 'views': views, 'likes': likes, 'dislikes': dislikes} ORDER BY place) AS history
FROM ordered
GROUP BY dataset, video_id
