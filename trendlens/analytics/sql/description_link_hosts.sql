WITH links AS (
    SELECT dataset, video_id, channel_title,
           rtrim(lower(unnest(regexp_extract_all(description, 'https?://([A-Za-z0-9.-]*)', 1))), '.') AS run
    FROM snapshots
    WHERE video_id IS NOT NULL
)
SELECT dataset, CASE WHEN starts_with(run, 'www.') THEN run[5:] ELSE run END AS host,
       count(DISTINCT video_id) AS videos, count(DISTINCT channel_title) AS channels
FROM links
WHERE run <> ''
GROUP BY ALL
