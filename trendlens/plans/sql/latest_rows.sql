-- All rows on each video's latest day in its dataset.
SELECT *
FROM snapshots
WHERE video_id IS NOT NULL
QUALIFY day = max(day) OVER (PARTITION BY dataset, video_id)
