WITH uses AS (
    SELECT DISTINCT category_id, video_id, unnest(tag_set) AS tag
    FROM snapshots WHERE video_id IS NOT NULL AND category_id IS NOT NULL
), scored AS (
    SELECT *, videos * videos / tag_videos AS score
    FROM (SELECT category_id, tag, count(*) AS videos FROM uses GROUP BY ALL)
    JOIN (SELECT tag, count(DISTINCT video_id) AS tag_videos FROM uses GROUP BY tag) USING (tag)
    WHERE videos >= 2
)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY score DESC, tag) AS tag_rank,
       tag, videos, tag_videos, score
FROM scored
QUALIFY tag_rank <= 10
