WITH lines AS (
    SELECT history.*, raw_history.artist_id AS source_id,
           history.artist_id <> raw_history.artist_id AS moved,
           count(DISTINCT raw_history.artist_id)
               OVER (PARTITION BY history.user_id, history.artist_id) > 1 AS collides
    FROM history JOIN raw_history USING (line_no)
)
SELECT artist_id,
       count(DISTINCT source_id) FILTER (moved) AS source_ids,
       count(*) FILTER (moved) AS moved_rows,
       CAST(sum(play_count) FILTER (moved) AS BIGINT) AS moved_plays,
       CAST(sum(play_count) AS BIGINT) AS total_plays,
       count(DISTINCT user_id) FILTER (collides) AS colliding_users
FROM lines
GROUP BY artist_id
HAVING bool_or(moved)
