WITH days AS (
    SELECT *, (day - min(day) OVER (PARTITION BY dataset, video_id))::INT AS age FROM $video_days WHERE views > 0
), steps AS (
    SELECT d.dataset, d.video_id, d.day, d.age, d.views, d.views / p.views AS factor
    FROM days d JOIN days p ON p.dataset = d.dataset AND p.video_id = d.video_id AND p.day = d.day - 1
), medians AS (
    SELECT dataset, age, list_sort(list(factor))[(count(*) + 1) // 2] AS median_factor
    FROM steps GROUP BY dataset, age HAVING count(*) >= 20
), spreads AS (
    SELECT dataset, age, median_factor,
           list_sort(list(abs(factor - median_factor)))[(count(*) + 1) // 2] AS spread
    FROM steps JOIN medians USING (dataset, age) GROUP BY dataset, age, median_factor
)
SELECT * FROM steps JOIN spreads USING (dataset, age)
WHERE spread > 0 AND abs(factor - median_factor) > 6 * spread
