WITH lists AS (
    SELECT dataset, list(DISTINCT video_id) AS ids FROM snapshots WHERE video_id IS NOT NULL GROUP BY dataset
)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, len(a.ids) AS videos_a, len(b.ids) AS videos_b,
       len(list_intersect(a.ids, b.ids)) AS shared, shared / len(list_distinct(a.ids || b.ids)) AS jaccard
FROM lists a JOIN lists b ON a.dataset < b.dataset
