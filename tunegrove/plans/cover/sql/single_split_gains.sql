WITH cells AS (
    SELECT column_name AS feature, number, label, count(*) AS n
    FROM plot_values
    WHERE is_training_plot
    GROUP BY ALL
),
class_shares AS (
    SELECT feature, threshold, number <= threshold AS is_left, sum(n) AS n,
           sum(n) / sum(sum(n)) OVER (PARTITION BY feature, threshold, is_left) AS p
    FROM (SELECT DISTINCT feature, number AS threshold FROM cells) JOIN cells USING (feature)
    GROUP BY feature, threshold, is_left, label
),
splits AS (
    SELECT impurity, feature, threshold,
           sum(n * CASE impurity WHEN 'gini' THEN 1 - p ELSE -log2(p) END) / sum(n) AS remaining,
           CAST(sum(n) FILTER (is_left) AS BIGINT) AS left_plots,
           CAST(sum(n) FILTER (NOT is_left) AS BIGINT) AS right_plots
    FROM class_shares, (VALUES ('gini'), ('entropy')) impurities (impurity)
    GROUP BY impurity, feature, threshold
)
-- The largest value sends every plot left, so what remains there is the impurity of the whole.
SELECT impurity, feature, split.threshold,
       round(whole.remaining - split.remaining, 9) + 0 AS gain,
       split.left_plots, split.right_plots
FROM splits split JOIN splits whole USING (impurity, feature)
WHERE split.right_plots IS NOT NULL AND whole.right_plots IS NULL
QUALIFY row_number() OVER (PARTITION BY impurity, feature ORDER BY gain DESC, split.threshold) = 1
