SELECT line_no, artist_id, name
FROM catalogue
WHERE artist_id IN (
    SELECT coalesce(good_id, artist_id) FROM plays LEFT JOIN aliases ON bad_id = artist_id
)
