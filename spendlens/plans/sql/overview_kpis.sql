SELECT filter_sets.filter_id, count(selected.filter_id) AS order_count,
    coalesce(sum(subtotal_pen), 0)::DECIMAL(28, 4) AS total_spend, avg(subtotal_pen) AS avg_order_value,
    count(DISTINCT supplier_name) AS unique_suppliers
FROM filter_sets LEFT JOIN selected ON selected.filter_id = filter_sets.filter_id GROUP BY 1
