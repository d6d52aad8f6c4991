SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)
            AS INTEGER) AS rank,
       artist_id, score
FROM model_scores ANTI JOIN history USING (user_id, artist_id)
QUALIFY rank <= 5
