WITH winners AS (
    SELECT *
    FROM deliveries
    WHERE video_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset, video_id, day ORDER BY received_at DESC, delivery_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS action FROM snapshots ANTI JOIN winners USING (dataset, video_id, day)
    UNION ALL BY NAME
    SELECT *, 'updated' AS action FROM winners SEMI JOIN snapshots USING (dataset, video_id, day)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM winners ANTI JOIN snapshots USING (dataset, video_id, day)
)
SELECT dataset, video_id, day AS trending_date, title, channel_title, category_id, tags, views, likes,
       dislikes, description, delivery_id, action
FROM merged
