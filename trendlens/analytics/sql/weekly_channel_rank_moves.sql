WITH ranks AS (
    SELECT dataset, week_start,
           row_number() OVER (
               PARTITION BY dataset, week_start ORDER BY count(*) DESC, channel_title
           ) AS channel_rank,
           channel_title, count(*) AS trending_days
    FROM (SELECT *, date_trunc('week', day)::DATE AS week_start FROM snapshots WHERE day IS NOT NULL)
    GROUP BY dataset, week_start, channel_title
)
SELECT r.*, max(p.channel_rank) FILTER (p.week_start = r.week_start - 7) AS previous_rank,
       max(p.channel_rank - r.channel_rank) FILTER (p.week_start = r.week_start - 7) AS places_gained,
       count(*) FILTER (p.channel_rank <= 10) AS weeks_on_chart
FROM ranks r
JOIN ranks p ON p.dataset = r.dataset AND p.channel_title IS NOT DISTINCT FROM r.channel_title
WHERE r.channel_rank <= 10 AND p.week_start <= r.week_start
GROUP BY ALL
