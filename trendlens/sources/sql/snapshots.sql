-- The stored records with their day and their distinct non-empty tags.
SELECT *,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS day,
       CASE WHEN tags <> '[none]'
            THEN list_distinct([tag FOR tag IN string_split(replace(tags, '"', ''), '|') IF tag <> ''])
            ELSE [] END AS tag_set
FROM trending_snapshots
