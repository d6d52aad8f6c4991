WITH ranked AS (
    SELECT user_id, bool_or(is_positive) AS is_relevant,
           row_number() OVER (PARTITION BY user_id ORDER BY max(score) DESC, artist_id) AS rank,
           row_number() OVER (PARTITION BY user_id ORDER BY is_relevant DESC) AS best_rank
    FROM scored_pairs
    WHERE NOT isnan(score)
    GROUP BY user_id, artist_id
)
SELECT user_id,
       count(*) AS relevant,
       count(*) FILTER (rank <= 5) AS hits,
       coalesce(1 / min(rank) FILTER (rank <= 5), 0) AS reciprocal_rank,
       coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= 5), 0)
           / sum(1 / log2(best_rank + 1)) FILTER (best_rank <= 5) AS ndcg
FROM ranked
WHERE is_relevant
GROUP BY user_id
