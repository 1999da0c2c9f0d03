SELECT dataset, video_id, generate_subscripts(history, 1) AS position, unnest(history, recursive := true)
FROM $video_histories
