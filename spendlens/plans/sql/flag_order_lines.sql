SELECT line_id, value_tier, is_cancelled, COLUMNS('^flag_') FROM lines
