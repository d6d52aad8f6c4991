WITH priors AS (
    SELECT numbers[55] AS label, count(*) / sum(count(*)) OVER () AS prior
    FROM cover_rows
    GROUP BY label
),
models AS (
    SELECT model_id,
           count(*) FILTER (label = prediction) / count(*) AS accuracy,
           avg(coalesce(prior, 0)) AS guess_accuracy
    FROM checks LEFT JOIN priors USING (label)
    GROUP BY model_id
)
SELECT *, CAST(row_number() OVER (ORDER BY accuracy DESC, model_id) AS INTEGER) AS rank,
       rank = 1 AS is_best
FROM models
