WITH published AS $weekly_top_category,
     revised AS (WITH snapshots AS $snapshots_with_feed SELECT * FROM $weekly_top_category)
SELECT o.dataset, date_trunc('week', o.start_date)::DATE AS week_start,
       o.category_id AS old_category_id, o.total_views AS old_total_views, o.number_of_videos AS old_videos,
       n.category_id AS new_category_id, n.total_views AS new_total_views, n.number_of_videos AS new_videos,
       o.category_id IS DISTINCT FROM n.category_id AS winner_changed
FROM published o
JOIN revised n ON n.dataset = o.dataset AND date_trunc('week', n.start_date) = date_trunc('week', o.start_date)
WHERE winner_changed OR old_total_views IS DISTINCT FROM new_total_views OR old_videos <> new_videos
