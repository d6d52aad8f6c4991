WITH marks AS (
    SELECT plot_id, model_id, bool_and(label = prediction) AS is_right
    FROM cover_checks
    WHERE label IS NOT NULL AND prediction IS NOT NULL
    GROUP BY ALL
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS shared_plots,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b,
       (only_a - only_b) / shared_plots AS accuracy_gap,
       (only_a - only_b) / sqrt(greatest(only_a + only_b, 1)) AS z_score
FROM marks a JOIN marks b ON a.plot_id = b.plot_id AND a.model_id < b.model_id
GROUP BY model_a, model_b
