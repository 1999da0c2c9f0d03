SELECT dataset, video_id, day, title, channel_title, category_id, category_name, views, likes, dislikes,
       count(*) OVER (PARTITION BY dataset, video_id) AS rows_on_day
FROM $latest_rows
LEFT JOIN categories ON region = dataset[:2] AND category_key = category_id::VARCHAR
