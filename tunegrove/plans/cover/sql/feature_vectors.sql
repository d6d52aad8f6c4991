SELECT plot_id, label, CAST(features AS DOUBLE[]) AS features
FROM plots
WHERE list_count(plots.features) = 54
