WITH best AS (
    SELECT *, row_number() OVER (
               PARTITION BY dataset, category_id ORDER BY ratio DESC, video_id, day, views, title
           ) AS place
    FROM $peak_rows
    QUALIFY place <= 10
)
SELECT u.dataset, u.category_id, category_name, coalesce(place, 0) AS position, video_id,
       title AS video_title, ratio AS ratio_likes_dislikes, views
FROM (SELECT DISTINCT dataset, category_id FROM snapshots) u
LEFT JOIN best b ON b.dataset = u.dataset AND b.category_id IS NOT DISTINCT FROM u.category_id
LEFT JOIN categories ON region = u.dataset[:2] AND category_key = u.category_id::VARCHAR
