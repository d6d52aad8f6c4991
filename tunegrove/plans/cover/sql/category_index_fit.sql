SELECT decoded_columns.feature_no, feature,
       categories IS NOT NULL AS is_categorical,
       coalesce(categories, []) AS categories
FROM decoded_columns LEFT JOIN cover_categories USING (feature_no)
