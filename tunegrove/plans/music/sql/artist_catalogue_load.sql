SELECT line_no, artist_id, name FROM catalogue
