SELECT artist_id, row_number() OVER (ORDER BY artist_id) - 1 AS artist_index FROM artist_pool
