WITH baskets AS $baskets, items AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM (SELECT basket, unnest(tag_set) AS tag FROM baskets)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(*) FROM baskets) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 3
