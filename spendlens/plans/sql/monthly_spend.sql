SELECT order_ym, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend
FROM default_view WHERE order_ym IS NOT NULL GROUP BY 1 ORDER BY 1
