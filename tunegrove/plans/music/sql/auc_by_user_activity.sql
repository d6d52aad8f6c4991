WITH per_user AS (
    SELECT user_id, avg(CAST(is_correct AS DOUBLE)) AS auc FROM logged_pairs GROUP BY user_id
),
bands AS (
    SELECT user_id, CAST(pow(10, floor(log10(count(*)))) AS BIGINT) AS band
    FROM history
    GROUP BY user_id
)
SELECT coalesce(band, 0) AS min_lines, count(*) AS users, avg(auc) AS mean_auc
FROM per_user LEFT JOIN bands USING (user_id)
GROUP BY min_lines
