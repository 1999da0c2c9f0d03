WITH cells AS (
    SELECT *, column_name NOT IN ('category_id', 'views', 'likes', 'dislikes') AS is_text
    FROM (SELECT COLUMNS(* EXCLUDE (tag_set))::VARCHAR FROM snapshots)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        video_id, trending_date, title, channel_title, category_id, tags, views, likes, dislikes, description
    ))
)
SELECT dataset, column_name, count(*) AS snapshots, count(*) - count(cell) AS null_values,
       count(*) FILTER (regexp_full_match(cell, '[ \t\n\r]*')) AS blanks,
       count(cell) FILTER (
           CASE WHEN column_name = 'video_id' THEN length(cell) <> 11
                WHEN column_name = 'trending_date' THEN day IS NULL
                WHEN column_name IN ('views', 'likes', 'dislikes') THEN starts_with(cell, '-') END
       ) AS invalid,
       count(DISTINCT cell) AS distinct_values, max(length(cell)) FILTER (is_text) AS max_length
FROM cells
GROUP BY dataset, column_name
