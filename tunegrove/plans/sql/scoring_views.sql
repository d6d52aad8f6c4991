-- Scores and AUC by brute force: every user with every artist, every positive with every negative.
model_scores AS (
    SELECT user_id, artist_id,
           list_dot_product(CAST(u.features AS DOUBLE[]), CAST(a.features AS DOUBLE[])) AS score
    FROM user_factors u, artist_factors a
),
model_top AS (
    SELECT user_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, artist_id)
                AS INTEGER) AS rank,
           artist_id, score
    FROM model_scores
    QUALIFY rank <= 5
),
artist_vectors AS (
    SELECT artist_id, vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM (SELECT artist_id, CAST(features AS DOUBLE[]) AS vector FROM artist_factors)
),
cosines AS (
    SELECT a.artist_id, b.artist_id AS similar_id,
           round(list_dot_product(a.vector, b.vector) / (a.norm * b.norm), 9) AS similarity
    FROM artist_vectors a, artist_vectors b
    WHERE a.artist_id <> b.artist_id AND a.norm > 0 AND b.norm > 0
),
logged_pairs AS (
    SELECT user_id,
           coalesce(p.score > n.score, false) AS is_correct,
           coalesce(NOT isnan(p.score) AND NOT isnan(n.score), false) AS is_scored
    FROM scored_pairs p JOIN scored_pairs n USING (user_id)
    WHERE p.is_positive AND NOT n.is_positive
)
