SELECT product_category, spec_model, count(order_id) AS order_count, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend
FROM default_view WHERE product_category IS NOT NULL AND spec_model IS NOT NULL
GROUP BY 1, 2 ORDER BY total_spend DESC, 1, 2 LIMIT 15
