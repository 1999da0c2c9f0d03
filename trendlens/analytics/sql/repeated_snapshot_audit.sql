SELECT dataset, video_id, day, count(*) AS copies,
       count(DISTINCT (title, channel_title, category_id, tags, views, likes, dislikes, description)) AS versions,
       list_filter([
           if(count(DISTINCT [title]) > 1, 'title', NULL),
           if(count(DISTINCT [channel_title]) > 1, 'channel_title', NULL),
           if(count(DISTINCT [category_id]) > 1, 'category_id', NULL),
           if(count(DISTINCT [tags]) > 1, 'tags', NULL),
           if(count(DISTINCT [views]) > 1, 'views', NULL),
           if(count(DISTINCT [likes]) > 1, 'likes', NULL),
           if(count(DISTINCT [dislikes]) > 1, 'dislikes', NULL),
           if(count(DISTINCT [description]) > 1, 'description', NULL)
       ], lambda name: name IS NOT NULL) AS differing,
       min(views) AS min_views, max(views) AS max_views
FROM snapshots
WHERE video_id IS NOT NULL AND day IS NOT NULL
GROUP BY dataset, video_id, day
HAVING count(*) > 1
