WITH days AS (
    SELECT dataset, day, coalesce(n, 0) AS n, unnest(['week', 'month']) AS unit
    FROM $calendar_days
    LEFT JOIN (SELECT dataset, day, count(*) AS n FROM snapshots GROUP BY ALL) USING (dataset, day)
)
SELECT dataset, unit, date_trunc(unit, day)::DATE AS period_start, min(day) AS start_date, max(day) AS end_date,
       sum(n)::BIGINT AS snapshots, count(*) FILTER (n > 0) AS days_with_rows,
       coalesce(list(day ORDER BY day) FILTER (n = 0), []) AS missing_days
FROM days
GROUP BY ALL
