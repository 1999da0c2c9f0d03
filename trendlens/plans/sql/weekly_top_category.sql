WITH weeks AS (
    SELECT dataset, date_trunc('week', day)::DATE AS week_start, min(day) AS start_date, max(day) AS end_date
    FROM $calendar_days
    GROUP BY ALL
), winners AS (
    SELECT dataset, week_start, category_id, count(*) AS pairs, sum(growth)::BIGINT AS gained,
           list(video_id ORDER BY video_id) AS ids
    FROM $weekly_video_growth
    GROUP BY dataset, week_start, category_id
    QUALIFY row_number() OVER (PARTITION BY dataset, week_start ORDER BY gained DESC, category_id) = 1
)
SELECT dataset, start_date, end_date, category_id, category_name, coalesce(pairs, 0) AS number_of_videos,
       CASE WHEN pairs IS NULL THEN 0 ELSE gained END AS total_views, coalesce(ids, []) AS video_ids
FROM weeks
LEFT JOIN winners USING (dataset, week_start)
LEFT JOIN categories ON region = dataset[:2] AND category_key = category_id::VARCHAR
