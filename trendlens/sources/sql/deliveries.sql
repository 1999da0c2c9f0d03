-- The feed with each delivery's day.
SELECT *,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS day
FROM snapshot_feed
