WITH example AS (
    SELECT bad_id, good_id FROM aliases ORDER BY bad_id = good_id, bad_id LIMIT 1
)
SELECT count(*) AS counted_lines,
       min(user_id) AS min_user, max(user_id) AS max_user,
       min(artist_id) AS min_artist, max(artist_id) AS max_artist,
       (SELECT bad_id FROM example) AS bad_id,
       (SELECT good_id FROM example) AS good_id,
       (SELECT coalesce(list(name ORDER BY line_no), [])
        FROM catalogue JOIN example ON catalogue.artist_id IN (bad_id, good_id)) AS names
FROM id_pairs
