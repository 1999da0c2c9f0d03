WITH seen AS (
    SELECT *, date_trunc('month', day)::DATE AS month FROM snapshots WHERE video_id IS NOT NULL AND day IS NOT NULL
), counts AS (
    SELECT dataset, month, tag, count(DISTINCT video_id) AS videos
    FROM (SELECT dataset, month, video_id, unnest(tag_set) AS tag FROM seen)
    GROUP BY ALL
), gains AS (
    SELECT c.*, coalesce(p.videos, 0) AS previous_videos, c.videos - previous_videos AS gain
    FROM counts c
    SEMI JOIN seen s ON s.dataset = c.dataset AND s.month = c.month - INTERVAL 1 MONTH
    LEFT JOIN counts p ON p.dataset = c.dataset AND p.tag = c.tag AND p.month = c.month - INTERVAL 1 MONTH
)
SELECT dataset, month, row_number() OVER (PARTITION BY dataset, month ORDER BY gain DESC, tag) AS tag_rank,
       tag, videos, previous_videos, gain
FROM gains
WHERE gain > 0
QUALIFY tag_rank <= 10
