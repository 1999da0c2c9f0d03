WITH videos AS (
    SELECT DISTINCT ON (dataset, video_id) dataset, video_id, channel_title, views, tag_set
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL AND views IS NOT NULL
    ORDER BY day DESC, views DESC, tags DESC, channel_title DESC
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY sum(views) DESC, tag) AS tag_rank, tag,
       sum(views)::BIGINT AS total_views, count(*) AS videos, count(DISTINCT channel_title) AS channels,
       first(video_id ORDER BY views DESC, video_id) AS top_video_id
FROM (SELECT *, unnest(tag_set) AS tag FROM videos)
GROUP BY dataset, tag
QUALIFY tag_rank <= 20
