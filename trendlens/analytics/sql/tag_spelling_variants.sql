-- DuckDB lowers letter by letter, so Unicode's rules for the dotted I and the final sigma are spelled out.
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS tag_videos,
           regexp_replace(replace(tag, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|\z)', '\1ς\2', 'g') AS special,
           regexp_replace(trim(lower(special), ' '), ' +', ' ', 'g') AS folded
    FROM $video_tags
)
SELECT folded, list_sort(list(DISTINCT tag)) AS spellings, count(DISTINCT video_id) AS videos,
       first(tag ORDER BY tag_videos DESC, tag) AS main_spelling, max(tag_videos) AS main_videos
FROM uses
WHERE folded <> ''
GROUP BY folded
HAVING count(DISTINCT tag) > 1
