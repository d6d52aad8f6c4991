WITH totals AS (
    SELECT user_id, artist_id, CAST(sum(play_count) AS BIGINT) AS total_plays
    FROM history
    GROUP BY user_id, artist_id
)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total_plays DESC, artist_id)
            AS INTEGER) AS rank,
       artist_id, name, total_plays
FROM totals LEFT JOIN latest_names USING (artist_id)
QUALIFY rank <= 5
