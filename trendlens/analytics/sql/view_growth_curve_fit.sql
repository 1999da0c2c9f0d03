WITH days AS (
    SELECT DISTINCT ON (dataset, video_id, day) dataset, video_id, day, views, category_id
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL AND views > 0
    ORDER BY views DESC, category_id
), bases AS (
    SELECT DISTINCT ON (dataset, video_id) * FROM days ORDER BY day
), points AS (
    SELECT b.category_id, ln(1 + (d.day - b.day)) AS x, ln(d.views / b.views) AS y
    FROM days d JOIN bases b USING (dataset, video_id)
    WHERE d.day > b.day
), fitted AS (
    SELECT *, sum(x * y) OVER category / sum(x * x) OVER category AS slope
    FROM points WINDOW category AS (PARTITION BY category_id)
)
SELECT category_id, count(*) AS points, max(slope) AS exponent, sqrt(avg((y - slope * x) ** 2)) AS rmse
FROM fitted
GROUP BY category_id
