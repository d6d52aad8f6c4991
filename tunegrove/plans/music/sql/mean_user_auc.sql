WITH per_user AS (
    SELECT avg(CAST(is_correct AS DOUBLE)) AS with_all,
           avg(CAST(is_correct AS DOUBLE)) FILTER (is_scored) AS with_scored
    FROM logged_pairs
    GROUP BY user_id
)
SELECT 'keep' AS cold_start, count(with_all) AS users, avg(with_all) AS mean_auc FROM per_user
UNION ALL
SELECT 'drop', count(with_scored), avg(with_scored) FROM per_user
