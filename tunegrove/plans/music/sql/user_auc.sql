WITH sides AS (
    SELECT user_id,
           count(*) FILTER (is_positive) AS positives,
           count(*) FILTER (NOT is_positive) AS negatives
    FROM scored_pairs
    GROUP BY user_id
)
SELECT user_id, positives, negatives,
       count(*) AS total_pairs,
       count(*) FILTER (is_correct) AS correct_pairs,
       count(*) FILTER (is_correct) / count(*) AS auc
FROM logged_pairs JOIN sides USING (user_id)
GROUP BY user_id, positives, negatives
