WITH seen AS (
    SELECT dataset, video_id, day, channel_title, views FROM snapshots WHERE video_id IS NOT NULL AND day IS NOT NULL
), month_ends AS (
    SELECT DISTINCT dataset, last_day(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))) AS as_of
    FROM seen GROUP BY dataset
), standing AS (
    SELECT * FROM seen JOIN month_ends USING (dataset)
    WHERE day <= as_of
    QUALIFY day = max(day) OVER (PARTITION BY dataset, as_of, video_id)
)
SELECT dataset, as_of,
       row_number() OVER (PARTITION BY dataset, as_of ORDER BY sum(views) DESC, channel_title) AS channel_rank,
       channel_title, sum(views)::BIGINT AS total_views, count(DISTINCT video_id) AS videos
FROM standing
GROUP BY dataset, as_of, channel_title
QUALIFY channel_rank <= 20
