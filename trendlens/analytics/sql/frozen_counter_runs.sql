WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, video_id ORDER BY day)
              - row_number() OVER (PARTITION BY dataset, video_id, views ORDER BY day) AS island
    FROM $video_days
    WHERE views IS NOT NULL
)
SELECT dataset, video_id, views, min(day) AS start_date, max(day) AS end_date, count(*) AS days
FROM islands
GROUP BY dataset, video_id, views, island
HAVING count(*) >= 3
