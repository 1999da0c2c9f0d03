WITH days AS (SELECT * FROM $video_days WHERE views IS NOT NULL)
SELECT d.*, p.day AS previous_day, d.views - p.views AS gain, gain / (d.day - p.day) AS gain_per_day,
       gain < 0 AS fell
FROM days d ASOF LEFT JOIN days p ON p.dataset = d.dataset AND p.video_id = d.video_id AND d.day > p.day
