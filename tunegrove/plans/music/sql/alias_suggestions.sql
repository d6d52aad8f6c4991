WITH artists AS (
    SELECT artist_id, name, coalesce(score, 0) AS plays,
           regexp_replace(lower(name), '[\p{P}\p{Z}\p{Cc}]', '', 'g') AS spelling
    FROM latest_names LEFT JOIN popularity USING (artist_id)
    WHERE artist_id NOT IN (SELECT bad_id FROM aliases WHERE bad_id <> good_id)
),
merged AS (
    SELECT artist_id, first_value(artist_id) OVER most_played AS target,
           first_value(name) OVER most_played AS good_name
    FROM artists
    WHERE spelling <> ''
    WINDOW most_played AS (PARTITION BY spelling ORDER BY plays DESC, artist_id)
    QUALIFY artist_id <> target
),
proposed AS (
    FROM merged
    UNION
    SELECT bad_id, target, good_name FROM merged JOIN aliases ON good_id = artist_id
)
SELECT artist_id AS bad_id, target AS good_id, name AS bad_name, good_name,
       CAST(coalesce(sum(play_count), 0) AS BIGINT) AS moved_plays
FROM proposed LEFT JOIN latest_names USING (artist_id) LEFT JOIN raw_history USING (artist_id)
GROUP BY ALL
