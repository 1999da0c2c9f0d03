WITH arrivals AS (
    SELECT video_id, dataset[:2] AS region, min(day) AS arrival FROM $video_days GROUP BY ALL
), origins AS (
    SELECT *, count(*) OVER (PARTITION BY region) AS started
    FROM (SELECT DISTINCT ON (video_id) * FROM arrivals ORDER BY arrival, region)
)
SELECT o.region AS origin, f.region AS follower, count(*) AS videos, count(*) / max(started) AS share,
       avg(f.arrival - o.arrival) AS mean_lag, max(f.arrival - o.arrival) AS max_lag
FROM origins o JOIN arrivals f ON f.video_id = o.video_id AND f.region <> o.region
GROUP BY ALL
