-- Every day from each dataset's first to its last.
SELECT dataset, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
FROM snapshots
GROUP BY dataset
