SELECT line_no, bad_id, good_id FROM alias_links
