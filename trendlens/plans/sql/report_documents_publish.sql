WITH records (dataset, report, place, label, size) AS (
    SELECT dataset, 1, video_rank, video_id, count(*) FROM $top_trending_videos GROUP BY ALL
    UNION ALL
    SELECT dataset, 2, rank() OVER (PARTITION BY dataset ORDER BY start_date),
           strftime(start_date, '%y.%d.%m'), number_of_videos
    FROM $weekly_top_category
    UNION ALL
    SELECT dataset, 3, rank() OVER (PARTITION BY dataset ORDER BY start_date),
           strftime(start_date, '%y.%d.%m'), max(tag_rank)
    FROM $monthly_top_tags GROUP BY dataset, start_date
    UNION ALL
    SELECT dataset, 4, channel_rank, channel_name, count(*) FROM $most_viewed_channels GROUP BY ALL
    UNION ALL
    SELECT dataset, 5, channel_rank, channel_name, count(*) FROM $most_trending_channels GROUP BY ALL
    UNION ALL
    SELECT dataset, 6, rank() OVER (PARTITION BY dataset ORDER BY category_id), category_id::VARCHAR,
           max(position)
    FROM $best_rated_videos_by_category GROUP BY dataset, category_id
), documents AS (
    SELECT dataset, unnest([1, 2, 3, 4, 5, 6]) AS report,
           unnest(['videos', 'weeks', 'months', 'channels', 'channels', 'categories']) AS root_key
    FROM (SELECT DISTINCT dataset FROM snapshots)
)
SELECT dataset, report, root_key, coalesce(place, 0) AS position, label, coalesce(size, 0) AS children
FROM documents LEFT JOIN records USING (dataset, report)
