WITH lists AS (
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)
                AS INTEGER) AS rank,
           artist_id, score
    FROM model_scores ANTI JOIN history USING (user_id, artist_id)
    QUALIFY rank <= 5
),
compared AS (
    SELECT user_id, rank, similar_id AS played_id, similarity
    FROM lists
    JOIN history USING (user_id)
    JOIN cosines ON cosines.artist_id = lists.artist_id AND similar_id = history.artist_id
)
SELECT lists.*, played_id, similarity
FROM lists LEFT JOIN compared USING (user_id, rank)
QUALIFY row_number() OVER (PARTITION BY user_id, rank ORDER BY similarity DESC, played_id) = 1
