SELECT dataset, nullif(video_id, '') AS video_id, nullif(trending_date, '') AS trending_date,
       nullif(title, '') AS title, nullif(channel_title, '') AS channel_title, category_id,
       nullif(tags, '') AS tags, views, likes, dislikes, nullif(description, '') AS description
FROM trending_snapshots
