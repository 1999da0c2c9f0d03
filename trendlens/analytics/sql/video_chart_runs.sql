WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, day ORDER BY views DESC, video_id) AS place
    FROM $video_days
    WHERE views IS NOT NULL
)
SELECT dataset, video_id, count(*) AS days, first(place ORDER BY day) AS first_place, min(place) AS best_place,
       first(day ORDER BY place, day) AS best_day, last(place ORDER BY day) AS last_place,
       count(*) FILTER (place <= 10) AS days_on_top
FROM places
GROUP BY dataset, video_id
