SELECT source, line_no, line, reason, source <> 'artist_lines' AND reason <> 'empty_id' AS fatal
FROM (
    SELECT *,
           CASE source
               WHEN 'play_lines' THEN CASE WHEN len(fields) <> 3 THEN 'field_count'
                                           WHEN list_count(ints) < 3 THEN 'not_integer' END
               WHEN 'artist_lines' THEN CASE WHEN len(fields) < 2 THEN 'field_count'
                                             WHEN ints[1] IS NULL THEN 'not_integer' END
               WHEN 'alias_lines' THEN CASE WHEN len(fields) <> 2 THEN 'field_count'
                                            WHEN fields[1] = '' THEN 'empty_id'
                                            WHEN list_count(ints) < 2 THEN 'not_integer' END
           END AS reason
    FROM listening_fields
)
WHERE reason IS NOT NULL
