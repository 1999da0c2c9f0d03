-- One row per region and category id, named by the first item with that id.
WITH lists AS (
    SELECT file_name[:2] AS region,
           json_extract(CASE WHEN json_valid(content) THEN content END, '$.items[*]') AS items
    FROM category_files
    WHERE file_name[3:] = '_category_id.json'
), items AS (
    SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists
)
SELECT region, (item ->> 'id') AS category_key,
       first(item ->> '$.snippet.title' ORDER BY place) AS category_name,
       min(place)::BIGINT AS position, count(*) AS listings
FROM items
WHERE (item ->> 'id') IS NOT NULL
GROUP BY ALL
