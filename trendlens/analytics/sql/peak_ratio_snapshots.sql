WITH peaks AS $peak_rows, standing AS (
    SELECT *, cume_dist() OVER (PARTITION BY dataset, category_id ORDER BY ratio) AS percentile
    FROM (SELECT DISTINCT dataset, category_id, video_id, ratio FROM peaks)
)
SELECT p.dataset, p.category_id, p.video_id, day, title, views, p.ratio, percentile
FROM peaks p
JOIN standing s
  ON s.dataset = p.dataset AND s.video_id = p.video_id AND s.category_id IS NOT DISTINCT FROM p.category_id
