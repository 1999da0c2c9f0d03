SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, main_name) AS channel_rank,
       main_name, count(*) AS trending_days, count(DISTINCT channel_title) AS names
FROM snapshots JOIN $channel_name_groups USING (channel_title)
GROUP BY dataset, main_name
QUALIFY channel_rank <= 10
