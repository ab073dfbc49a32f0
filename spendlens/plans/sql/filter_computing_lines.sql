SELECT line_id, order_id, category, unit_price_pen FROM computing_lines
