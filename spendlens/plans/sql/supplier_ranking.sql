SELECT supplier_name, count(order_id) AS order_count, sum(subtotal_pen)::DECIMAL(28, 4) AS total_value,
    avg(subtotal_pen) AS avg_value, row_number() OVER (ORDER BY sum(subtotal_pen) DESC, supplier_name) AS rank,
    rank <= 15 AS in_top_15
FROM default_view WHERE supplier_name IS NOT NULL GROUP BY 1
