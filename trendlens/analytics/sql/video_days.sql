-- One row per dataset, video and day, with that day's highest views.
SELECT dataset, video_id, day, max(views) AS views
FROM snapshots
WHERE video_id IS NOT NULL AND day IS NOT NULL
GROUP BY dataset, video_id, day
