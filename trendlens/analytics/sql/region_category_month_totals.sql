SELECT grouping(region, category_id, month)::INT AS level, region, category_id, month, count(*) AS snapshots,
       count(*) FILTER (views > 100000) AS popular_snapshots, count(DISTINCT video_id) AS videos,
       count(DISTINCT channel_title) AS channels
FROM (SELECT *, dataset[:2] AS region, date_trunc('month', day)::DATE AS month FROM snapshots)
GROUP BY CUBE (region, category_id, month)
HAVING count(*) > 0
