SELECT delivery_department, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend
FROM default_view WHERE delivery_department IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
