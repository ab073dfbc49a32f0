SELECT entity_name, count(order_id) AS order_count, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend,
    avg(subtotal_pen) AS avg_value, count(DISTINCT supplier_name) AS n_suppliers,
    row_number() OVER (ORDER BY sum(subtotal_pen) DESC, entity_name) AS rank, rank <= 15 AS in_top_15
FROM default_view WHERE entity_name IS NOT NULL GROUP BY 1
