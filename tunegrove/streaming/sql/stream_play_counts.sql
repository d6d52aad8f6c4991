SELECT line_no, CASE WHEN user_id IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
       user_id, artist_id, play_count
FROM play_lines LEFT JOIN history USING (line_no)
