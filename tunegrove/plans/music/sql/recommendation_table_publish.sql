WITH active AS (
    SELECT DISTINCT user_id FROM plays WHERE user_id IS NOT NULL
),
served AS (
    SELECT user_id, rank, 'model' AS source, artist_id, score
    FROM active JOIN model_top USING (user_id)
    UNION ALL
    SELECT user_id, CAST(rank AS INTEGER), 'popular', artist_id, score
    FROM active, popularity
    WHERE rank <= 5 AND user_id NOT IN (SELECT user_id FROM user_factors)
)
SELECT user_id, rank, source, artist_id, name, score
FROM served LEFT JOIN latest_names USING (artist_id)
