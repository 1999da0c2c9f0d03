SELECT dataset, month, tag, video_id, count(*) AS uses
FROM (SELECT dataset, month, tag, unnest(video_ids) AS video_id FROM $monthly_tag_index)
GROUP BY ALL
