SELECT line_no, rank, artist_id, name, score
FROM model_top JOIN catalogue USING (artist_id)
WHERE user_id = 2093760
