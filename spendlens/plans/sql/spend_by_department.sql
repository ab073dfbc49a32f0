SELECT delivery_department, count(*) AS order_count,
    round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_spend_pen, count(DISTINCT entity_name) AS unique_entities
FROM active WHERE delivery_department IS NOT NULL
GROUP BY 1 ORDER BY total_spend_pen DESC, 1 LIMIT 15
