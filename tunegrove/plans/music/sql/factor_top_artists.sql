SELECT user_id, rank, artist_id, score FROM model_top
