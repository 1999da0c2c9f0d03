WITH spans AS (
    SELECT dataset, date_trunc('week', day)::DATE AS week_start, video_id,
           min(day) AS first_day, max(day) AS last_day
    FROM snapshots
    GROUP BY ALL
    HAVING min(day) < max(day)
)
SELECT s.*, l.category_id, f.views AS first_views, l.views AS last_views, l.views - f.views AS growth
FROM spans s
JOIN snapshots f ON f.dataset = s.dataset AND f.video_id = s.video_id AND f.day = s.first_day
JOIN snapshots l ON l.dataset = s.dataset AND l.video_id = s.video_id AND l.day = s.last_day
