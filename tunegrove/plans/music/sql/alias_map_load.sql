SELECT bad_id, good_id, line_no FROM aliases
