WITH cells AS (
    SELECT feature_no, number, 1 AS is_old FROM decoded_line_values
    UNION ALL
    SELECT feature_no, number, 0 FROM decoded_plot_values WHERE number IS NOT NULL
),
gaps AS (
    SELECT feature,
           CAST(sum(is_old) OVER whole AS BIGINT) AS old_values,
           CAST(sum(1 - is_old) OVER whole AS BIGINT) AS new_values,
           round(abs(sum(is_old) OVER so_far / old_values
                     - sum(1 - is_old) OVER so_far / new_values), 9) AS distance,
           number AS at_value
    FROM cells JOIN decoded_columns USING (feature_no)
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY number)
)
SELECT *
FROM gaps
WHERE old_values > 0 AND new_values > 0
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY distance DESC, at_value) = 1
