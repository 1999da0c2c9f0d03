WITH used AS (
    SELECT dataset, category_id::VARCHAR AS category_key, count(*) AS n, count(DISTINCT video_id) AS ids
    FROM snapshots GROUP BY ALL
), listed AS (
    SELECT * FROM (SELECT DISTINCT dataset FROM snapshots) JOIN categories ON region = dataset[:2]
)
SELECT dataset, category_key, category_name,
       CASE WHEN n IS NULL THEN 'unused' WHEN region IS NULL THEN 'unlisted' ELSE 'matched' END AS status,
       coalesce(n, 0) AS snapshots, coalesce(ids, 0) AS videos
FROM used FULL JOIN listed USING (dataset, category_key)
