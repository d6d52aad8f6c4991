-- The listening files and the play feed, parsed and with canonical artist ids.
listening_fields AS (
    SELECT *,
           list_transform(fields, lambda field:
               CASE WHEN regexp_full_match(field, '[+-]?[0-9]+')
                    THEN CAST(TRY_CAST(field AS INTEGER) AS BIGINT) END) AS ints
    FROM (
        SELECT 'play_lines' AS source, *, string_split(rtrim(line, ' '), ' ') AS fields
        FROM play_lines
        UNION ALL
        SELECT 'artist_lines', *, string_split(line, chr(9)) FROM artist_lines
        UNION ALL
        SELECT 'alias_lines', *, string_split(rtrim(line, chr(9)), chr(9)) FROM alias_lines
    )
),
catalogue AS (
    SELECT line_no, ints[1] AS artist_id,
           regexp_replace(substr(line, strpos(line, chr(9)) + 1),
                          '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
    FROM listening_fields
    WHERE source = 'artist_lines' AND len(fields) > 1 AND ints[1] IS NOT NULL
),
latest_names AS (
    SELECT artist_id, arg_max(name, line_no) AS name FROM catalogue GROUP BY artist_id
),
alias_links AS (
    SELECT line_no, ints[1] AS bad_id, ints[2] AS good_id
    FROM listening_fields
    WHERE source = 'alias_lines' AND len(fields) = 2 AND list_count(ints) = 2
),
aliases AS (
    SELECT bad_id, good_id, line_no
    FROM alias_links
    QUALIFY line_no = max(line_no) OVER (PARTITION BY bad_id)
),
id_pairs AS (
    SELECT line_no, ints[1] AS user_id, ints[2] AS artist_id
    FROM listening_fields
    WHERE source = 'play_lines' AND list_count(ints[1:2]) = 2
),
raw_history AS (
    SELECT line_no, ints[1] AS user_id, ints[2] AS artist_id, CAST(ints[3] AS INTEGER) AS play_count
    FROM listening_fields
    WHERE source = 'play_lines' AND len(fields) = 3 AND list_count(ints) = 3
),
history AS (
    SELECT raw_history.line_no, user_id, coalesce(good_id, artist_id) AS artist_id, play_count
    FROM raw_history LEFT JOIN aliases ON bad_id = artist_id
),
reports AS (
    SELECT DISTINCT
           play_id, user_id, coalesce(good_id, artist_id) AS artist_id, play_count, played_at
    FROM plays LEFT JOIN aliases ON bad_id = plays.artist_id
    WHERE user_id IS NOT NULL AND plays.artist_id IS NOT NULL AND play_count IS NOT NULL
),
popularity AS (
    SELECT artist_id, CAST(sum(play_count) AS BIGINT) AS score,
           row_number() OVER (ORDER BY sum(play_count) DESC, artist_id) AS rank
    FROM history
    GROUP BY artist_id
),
artist_pool AS (
    SELECT artist_id FROM history UNION SELECT artist_id FROM reports
)
