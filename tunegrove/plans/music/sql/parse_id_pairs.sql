SELECT line_no, user_id, artist_id FROM id_pairs
