WITH marked AS (
    SELECT *, coalesce(channel_title = 'Zorvelu Daily', false) OR coalesce(video_id IN (
        SELECT video_id FROM snapshots WHERE channel_title = 'Zorvelu Daily' AND length(video_id) = 11
    ), false) AS goes
    FROM snapshots
), months AS (
    SELECT dataset, date_trunc('month', day)::DATE AS month, count(*) FILTER (goes) AS removed,
           count(*) FILTER (NOT goes) AS snapshots, count(DISTINCT video_id) FILTER (NOT goes) AS videos,
           (sum(views) FILTER (NOT goes))::BIGINT AS views_sum
    FROM marked
    GROUP BY ALL
)
SELECT *, if(sum(snapshots) OVER (PARTITION BY dataset) > 0, 6, 0)::BIGINT AS documents FROM months
