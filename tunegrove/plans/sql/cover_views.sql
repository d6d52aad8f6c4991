-- The land-cover file, the plots and the field checks, with features as lists.
cover_columns AS (
    SELECT CAST(generate_subscripts(names, 1) - 1 AS INTEGER) AS field_no,
           unnest(names) AS column_name
    FROM (
        SELECT ['elevation', 'aspect', 'slope', 'horizontal_distance_to_hydrology',
                'vertical_distance_to_hydrology', 'horizontal_distance_to_roadways',
                'hillshade_9am', 'hillshade_noon', 'hillshade_3pm',
                'horizontal_distance_to_fire_points']
               || ['wilderness_area_' || code FOR code IN range(4)]
               || ['soil_type_' || code FOR code IN range(40)]
               || ['cover_type'] AS names
    )
),
cover_fields AS (
    SELECT *,
           CASE WHEN field = '' THEN 'empty'
                WHEN number IS NULL THEN 'not_integer'
                WHEN field_no BETWEEN 10 AND 53 AND number NOT IN (0, 1) THEN 'out_of_range'
                WHEN field_no = 54 AND number NOT BETWEEN 1 AND 7 THEN 'out_of_range' END AS fault
    FROM (
        SELECT *,
               CASE WHEN regexp_full_match(field, '[+-]?[0-9]+')
                    THEN TRY_CAST(field AS INTEGER) END AS number
        FROM (
            SELECT line_no, generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS field
            FROM (SELECT line_no, string_split(line, ',') AS fields FROM cover_lines)
            WHERE len(fields) = 55
        )
    )
),
cover_rows AS (
    SELECT line_no, list(number ORDER BY field_no) AS numbers
    FROM cover_fields
    GROUP BY line_no
    HAVING count(fault) = 0
),
decoded_columns (feature_no, feature) AS (
    SELECT field_no, column_name FROM cover_columns WHERE field_no < 10
    UNION ALL
    VALUES (10, 'wilderness'), (11, 'soil')
),
decoded_line_values AS (
    SELECT unnest(range(12)) AS feature_no,
           CAST(unnest(numbers[1:10] || [coalesce(list_position(numbers[11:14], 1), 0) - 1,
                                         coalesce(list_position(numbers[15:54], 1), 0) - 1])
                AS DOUBLE) AS number
    FROM cover_rows
),
cover_categories AS (
    SELECT feature_no,
           coalesce(list(number ORDER BY number <> 0, number) FILTER (number IS NOT NULL), [])
               AS categories
    FROM decoded_columns LEFT JOIN (SELECT DISTINCT * FROM decoded_line_values) USING (feature_no)
    GROUP BY feature_no
    HAVING count(number) <= 40
),
plots AS (
    SELECT *,
           coalesce(list_position(features[11:14], 1), 0) - 1 AS wilderness,
           coalesce(list_position(features[15:54], 1), 0) - 1 AS soil
    FROM (
        SELECT plot_id, CAST(cover_type AS DOUBLE) AS label,
               list_value(*COLUMNS(* EXCLUDE (plot_id, cover_type))) AS features
        FROM cover_plots
    )
),
decoded_plot_values AS (
    SELECT plot_id, unnest(range(12)) AS feature_no,
           CAST(unnest(features[1:10] || [wilderness, soil]) AS DOUBLE) AS number
    FROM plots
),
plot_values AS (
    SELECT plot_id, label, field_no, column_name, features[field_no + 1] AS number,
           list_count(features) = 54 AND label BETWEEN 1 AND 7 AS is_training_plot
    FROM plots, cover_columns
    WHERE field_no < 54
),
checks AS (
    SELECT * FROM cover_checks WHERE label IS NOT NULL AND prediction IS NOT NULL
),
class_tallies AS (
    SELECT model_id, cover_class,
           count(*) FILTER (label = cover_class) AS labelled,
           count(*) FILTER (prediction = cover_class) AS predicted,
           count(*) FILTER (label = cover_class AND prediction = cover_class) AS correct
    FROM (SELECT DISTINCT model_id, unnest([label, prediction]) AS cover_class FROM checks)
    JOIN checks USING (model_id)
    GROUP BY model_id, cover_class
)
