-- Every pair of videos with at least 5 tags each that share at least 70% of the tags in either.
WITH items AS (SELECT *, count(*) OVER (PARTITION BY video_id) AS n FROM $video_tags QUALIFY n >= 5)
SELECT a.video_id AS video_a, b.video_id AS video_b, count(*) AS shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM items a JOIN items b ON a.tag = b.tag AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id, a.n, b.n
HAVING 10 * count(*) >= 7 * (a.n + b.n - count(*))
