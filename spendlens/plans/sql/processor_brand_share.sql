SELECT spec_processor_brand AS brand, count(*) AS order_count,
    round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_spend_pen,
    ((count(*) * 10000 // sum(count(*)) OVER () + 5) // 10 * 0.1)::DECIMAL(4, 1) AS pct_of_orders
FROM active WHERE spec_processor_brand IS NOT NULL GROUP BY 1 ORDER BY order_count DESC, 1
