-- The popular rows on which a video's like-to-dislike ratio is highest within a dataset and category.
SELECT *, likes::DOUBLE / dislikes AS ratio
FROM snapshots
WHERE video_id IS NOT NULL AND views > 100000 AND dislikes <> 0
QUALIFY ratio = max(ratio) OVER (PARTITION BY dataset, category_id, video_id)
