WITH RECURSIVE graph AS $tag_links, nodes AS (
    SELECT tag, count(*) AS links, sum(weight)::BIGINT AS strength, count(*) OVER () AS n FROM graph GROUP BY tag
), scores AS (
    SELECT 0 AS iteration, tag, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15::DOUBLE / max(n) + 0.85::DOUBLE * sum(score * weight / strength)
    FROM scores JOIN graph USING (tag) JOIN nodes USING (tag)
    WHERE iteration < 20
    GROUP BY iteration, neighbour
)
SELECT tag, links, strength, score FROM nodes JOIN scores USING (tag) WHERE iteration = 20
