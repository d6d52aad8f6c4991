SELECT model_id, feature, code,
       count(*) AS checks,
       count(*) FILTER (label = prediction) AS correct,
       count(*) FILTER (label = prediction) / count(*) AS accuracy
FROM checks
JOIN (
    SELECT plot_id, unnest(['wilderness', 'soil']) AS feature, unnest([wilderness, soil]) AS code
    FROM plots
) USING (plot_id)
GROUP BY model_id, feature, code
