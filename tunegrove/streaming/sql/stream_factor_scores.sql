SELECT play_id, user_id, artist_id, coalesce(score, CAST('NaN' AS DOUBLE)) AS score
FROM reports LEFT JOIN model_scores USING (user_id, artist_id)
