WITH months AS (
    SELECT dataset, date_trunc('month', day)::DATE AS month, min(day) AS start_date, max(day) AS end_date
    FROM $calendar_days
    GROUP BY ALL
), winners AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, month ORDER BY uses DESC, tag) AS place
    FROM $monthly_tag_index
    QUALIFY place <= 10
)
SELECT dataset, start_date, end_date, coalesce(place, 0) AS tag_rank, tag,
       coalesce(uses, 0) AS number_of_videos, coalesce(video_ids, []) AS video_ids
FROM months LEFT JOIN winners USING (dataset, month)
