WITH days AS (
    SELECT dataset, video_id, day, list_sort(list_distinct(flatten(list(tag_set)))) AS today
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL AND tags IS NOT NULL
    GROUP BY dataset, video_id, day
), steps AS (
    SELECT *, lag(day) OVER timeline AS previous_day, lag(today) OVER timeline AS earlier
    FROM days WINDOW timeline AS (PARTITION BY dataset, video_id ORDER BY day)
)
SELECT dataset, video_id, day, previous_day,
       [tag FOR tag IN today IF NOT list_contains(earlier, tag)] AS added,
       [tag FOR tag IN earlier IF NOT list_contains(today, tag)] AS removed,
       len(list_intersect(today, earlier)) AS kept
FROM steps
WHERE today <> earlier
