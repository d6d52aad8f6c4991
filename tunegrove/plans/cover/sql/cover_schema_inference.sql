WITH seen AS (
    SELECT field_no, number,
           regexp_full_match(field, '[+-]?[0-9]+')
               AND TRY_CAST(field AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AS is_double,
           field <> '' AS has_value
    FROM cover_fields
)
SELECT cover_columns.field_no, column_name,
       CASE WHEN bool_and(number IS NOT NULL) FILTER (has_value) THEN 'int'
            WHEN bool_and(is_bigint) FILTER (has_value) THEN 'bigint'
            WHEN bool_and(is_double) FILTER (has_value) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (NOT has_value) AS empty_values,
       count(*) FILTER (has_value AND number IS NULL) AS non_int_values
FROM cover_columns LEFT JOIN seen USING (field_no)
GROUP BY cover_columns.field_no, column_name
