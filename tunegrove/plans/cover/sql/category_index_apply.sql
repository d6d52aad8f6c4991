SELECT plot_id,
       list(coalesce(list_position(categories, number) - 1, len(categories), number)
            ORDER BY feature_no) AS indexed,
       CAST(count(*) FILTER (NOT list_contains(categories, number)) AS INTEGER) AS unseen_values
FROM decoded_plot_values LEFT JOIN cover_categories USING (feature_no)
GROUP BY plot_id
HAVING count(number) = 12
