WITH RECURSIVE baskets AS $baskets, items AS (
    SELECT basket, unnest(tag_set) AS tag, (SELECT count(*) FROM baskets) AS total FROM baskets
), grown AS (
    SELECT basket, tag, tag AS tags, 1 AS set_size, count(*) OVER (PARTITION BY tag) AS n, total
    FROM items
    QUALIFY n >= 10 AND n * 1000 >= total
    UNION ALL
    SELECT g.basket, i.tag, g.tags || '|' || i.tag, g.set_size + 1,
           count(*) OVER (PARTITION BY g.tags, i.tag) AS holding, g.total
    FROM grown g JOIN items i ON i.basket = g.basket AND i.tag > g.tag
    WHERE g.set_size < 4
    QUALIFY holding >= 10 AND holding * 1000 >= g.total
)
SELECT DISTINCT tags AS tag_set, set_size, n AS baskets, n / total AS support FROM grown
