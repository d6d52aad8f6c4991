SELECT user_id, artist_id, coalesce(score, CAST('NaN' AS DOUBLE)) AS score
FROM (SELECT DISTINCT user_id, artist_id FROM reports)
LEFT JOIN model_scores USING (user_id, artist_id)
