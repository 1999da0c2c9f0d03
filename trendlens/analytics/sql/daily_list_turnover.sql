WITH days AS (
    SELECT *, day = min(day) OVER (PARTITION BY dataset, video_id) AS is_debut FROM $video_days
), lists AS (
    SELECT dataset, day, list(video_id) AS ids, count(*) FILTER (is_debut) AS debuts,
           lag(day) OVER calendar AS previous_day, coalesce(lag(list(video_id)) OVER calendar, []) AS before
    FROM days
    GROUP BY dataset, day
    WINDOW calendar AS (PARTITION BY dataset ORDER BY day)
)
SELECT dataset, day, previous_day, len(ids) AS videos, len(list_intersect(ids, before)) AS stayed, debuts,
       videos - stayed - debuts AS returned, len(before) - stayed AS left_list
FROM lists
