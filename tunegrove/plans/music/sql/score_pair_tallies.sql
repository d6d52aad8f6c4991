WITH tallies AS (
    SELECT user_id, score,
           count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives
    FROM scored_pairs
    GROUP BY user_id, score
)
SELECT *,
       (SELECT count(*)
        FROM scored_pairs other
        WHERE other.user_id = tallies.user_id AND NOT is_positive AND other.score < tallies.score
       ) AS lower_negatives
FROM tallies
