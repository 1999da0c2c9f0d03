SELECT dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY day DESC, views DESC, video_id, title, tags) AS position,
       day, video_id, title, views,
       CASE WHEN tags <> '[none]' THEN string_split(replace(tags, '"', ''), '|') ELSE [] END AS tag_list
FROM snapshots
WHERE channel_title = 'Zorvelu Daily' AND day BETWEEN DATE '2023-12-01' AND DATE '2024-02-29'
