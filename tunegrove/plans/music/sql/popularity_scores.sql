SELECT play_id, user_id, artist_id, score FROM reports LEFT JOIN popularity USING (artist_id)
