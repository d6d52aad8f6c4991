SELECT count(*) AS counted_lines,
       min(user_id) AS min_user, max(user_id) AS max_user,
       min(artist_id) AS min_artist, max(artist_id) AS max_artist
FROM id_pairs
