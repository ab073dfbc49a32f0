SELECT spec_processor_brand, count(order_id) AS order_count, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend,
    100 * count(order_id) / nullif(sum(count(order_id)) OVER (), 0) AS pct_of_orders
FROM default_view WHERE spec_processor_brand IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
