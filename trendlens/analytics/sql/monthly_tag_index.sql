WITH texts AS (
    SELECT DISTINCT dataset, date_trunc('month', day)::DATE AS month, video_id, tags
    FROM snapshots
    WHERE day IS NOT NULL AND tags <> '[none]'
), tokens AS (
    SELECT dataset, month, video_id, replace(unnest(string_split(tags, '|')), '"', '') AS tag FROM texts
)
SELECT dataset, month, tag, count(*) AS uses, count(DISTINCT video_id) AS videos,
       list(video_id ORDER BY video_id) AS video_ids
FROM tokens
GROUP BY ALL
