SELECT user_id, artist_id, score FROM model_scores WHERE user_id = 2093760
