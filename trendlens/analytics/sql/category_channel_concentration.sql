WITH channels AS (
    SELECT dataset, category_id, count(*) AS days, sum(count(*)) OVER category AS total,
           list(count(*)) OVER category AS all_days,
           sum(count(*)) OVER (category ORDER BY count(*) DESC, channel_title) - count(*) AS days_above
    FROM snapshots
    WHERE channel_title IS NOT NULL
    GROUP BY dataset, category_id, channel_title
    WINDOW category AS (PARTITION BY dataset, category_id)
)
SELECT dataset, category_id, count(*) AS channels, sum(days)::BIGINT AS trending_days,
       max(days / total) AS top_share, sum((days / total) ** 2) AS hhi,
       count(*) FILTER (2 * days_above < total) AS channels_for_half,
       sum(list_sum([abs(other - days) FOR other IN all_days])) / (2 * count(*) * sum(days)) AS gini
FROM channels
GROUP BY dataset, category_id
