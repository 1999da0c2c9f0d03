-- The graph of tags that share at least 3 baskets, with every link in both directions.
SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS neighbour, together AS weight
FROM $tag_pair_lift
