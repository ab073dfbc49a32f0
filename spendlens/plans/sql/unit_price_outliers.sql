SELECT order_id, part_number, supplier_ruc, entity_ruc, unit_price_pen, count(*) OVER article AS peer_count,
    (median(unit_price_pen::DECIMAL(20, 5)) OVER article)::DOUBLE AS median_price,
    unit_price_pen::DOUBLE / median_price AS price_ratio
FROM active WHERE part_number IS NOT NULL AND unit_price_pen > 0
WINDOW article AS (PARTITION BY part_number)
QUALIFY peer_count >= 5 AND price_ratio NOT BETWEEN 0.5 AND 2
