WITH islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY dataset, video_id ORDER BY day))::INT AS island
    FROM $video_days
)
SELECT dataset, video_id, row_number() OVER earlier AS streak_no, min(day) AS start_date, max(day) AS end_date,
       count(*) AS days, min(day) - lag(max(day)) OVER earlier - 1 AS days_away, max(views) AS peak_views
FROM islands
GROUP BY dataset, video_id, island
WINDOW earlier AS (PARTITION BY dataset, video_id ORDER BY island)
