SELECT line_id, published_date, accepted_date, order_year, order_month, order_quarter, order_ym FROM lines
