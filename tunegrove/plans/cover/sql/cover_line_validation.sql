SELECT line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count,
       NULL AS column_name, 'field_count' AS reason
FROM cover_lines
WHERE field_count <> 55
UNION ALL
SELECT line_no, 55, arg_min(column_name, field_no), arg_min(fault, field_no)
FROM cover_fields JOIN cover_columns USING (field_no)
WHERE fault IS NOT NULL
GROUP BY line_no
