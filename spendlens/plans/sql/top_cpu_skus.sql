SELECT spec_processor_brand, spec_processor_sku, coalesce(sum(delivery_quantity), 0)::BIGINT AS unit_count,
    sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend, spec_processor_brand || ' ' || spec_processor_sku AS label
FROM default_view WHERE spec_processor_brand IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 15
