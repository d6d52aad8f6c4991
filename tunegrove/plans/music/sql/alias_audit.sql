WITH name_lists AS (
    SELECT artist_id, list(name ORDER BY line_no) AS names FROM catalogue GROUP BY artist_id
)
SELECT bad_id, good_id, coalesce(bad.names, []) AS bad_names, coalesce(good.names, []) AS good_names
FROM aliases
LEFT JOIN name_lists bad ON bad.artist_id = bad_id
LEFT JOIN name_lists good ON good.artist_id = good_id
