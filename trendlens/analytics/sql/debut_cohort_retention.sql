WITH days AS $video_days, ages AS (
    SELECT dataset, video_id, min(day) AS debut, unnest(range(29))::INT AS age FROM days GROUP BY dataset, video_id
)
SELECT a.dataset, date_trunc('week', debut)::DATE AS cohort_week, age, count(*) AS at_risk,
       count(d.day) AS trending, count(d.day) / count(*) AS retention
FROM ages a
JOIN (SELECT DISTINCT dataset, day FROM days) c ON c.dataset = a.dataset AND c.day = debut + age
LEFT JOIN days d ON d.dataset = a.dataset AND d.video_id = a.video_id AND d.day = c.day
GROUP BY ALL
