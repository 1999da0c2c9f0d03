WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY channel_title) AS tags, count(*) OVER (PARTITION BY tag) AS channels
    FROM (SELECT DISTINCT channel_title, unnest(tag_set) AS tag FROM snapshots WHERE channel_title IS NOT NULL)
), nodes AS (
    SELECT channel_title, n.tags, row_number() OVER (ORDER BY count(*) DESC, channel_title) = 1 AS is_source
    FROM snapshots JOIN (SELECT DISTINCT channel_title, tags FROM links) n USING (channel_title)
    GROUP BY channel_title, n.tags
), scores AS (
    SELECT 0 AS iteration, channel_title, is_source::DOUBLE AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, channel_title, 0.85::DOUBLE * sum(got / channels) + 0.15 * is_source::DOUBLE
    FROM (
        SELECT iteration, tag, sum(score / tags) AS got
        FROM scores JOIN links USING (channel_title)
        WHERE iteration < 10
        GROUP BY iteration, tag
    )
    JOIN links USING (tag) JOIN nodes USING (channel_title)
    GROUP BY iteration, channel_title, is_source
)
SELECT channel_title, tags, is_source, score FROM nodes JOIN scores USING (channel_title) WHERE iteration = 10
