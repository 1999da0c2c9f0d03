SELECT dataset, date_trunc('month', day)::DATE AS month, count(*) AS snapshots,
       count(DISTINCT video_id) AS videos, min(day) AS first_day, max(day) AS last_day,
       sum(views)::BIGINT AS views_sum, sum(length(description))::BIGINT AS description_chars
FROM snapshots
GROUP BY ALL
