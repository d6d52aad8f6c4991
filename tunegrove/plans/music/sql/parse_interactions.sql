SELECT line_no, user_id, artist_id, play_count FROM raw_history
