WITH videos AS (
    SELECT first({'views': views, 'channel': channel_title} ORDER BY day DESC, views DESC, channel_title DESC)
               AS latest,
           list(dataset[:2]) AS seen_in
    FROM snapshots
    WHERE video_id IS NOT NULL AND day IS NOT NULL AND views IS NOT NULL
    GROUP BY video_id
)
SELECT row_number() OVER (ORDER BY sum(latest.views) DESC, latest.channel) AS channel_rank,
       latest.channel AS channel_title, sum(latest.views)::BIGINT AS total_views, count(*) AS videos,
       list_sort(list_distinct(flatten(list(seen_in)))) AS regions
FROM videos
GROUP BY latest.channel
QUALIFY channel_rank <= 20
