SELECT supplier_ruc, supplier_name, count(*) AS order_count,
    round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_value_pen,
    (sign(sum(subtotal_pen)) * ((abs(sum(subtotal_pen) * 10000)::HUGEINT // count(subtotal_pen) + 50) // 100)
        * 0.01)::DECIMAL(28, 2) AS avg_order_value_pen
FROM active WHERE supplier_name IS NOT NULL
GROUP BY 1, 2 ORDER BY total_value_pen DESC, 1 NULLS LAST, 2 LIMIT 10
