WITH pairs AS (
    SELECT entity_ruc, supplier_ruc, sum(subtotal_pen) AS spend
    FROM active WHERE subtotal_pen > 0 AND entity_ruc IS NOT NULL AND supplier_ruc IS NOT NULL GROUP BY 1, 2
)
SELECT entity_ruc, count(*) AS supplier_count, sum(spend)::DECIMAL(28, 4) AS total_spend,
    first(supplier_ruc ORDER BY spend DESC, supplier_ruc) AS main_supplier_ruc,
    100 * max(spend)::DOUBLE / sum(spend)::DOUBLE AS main_supplier_pct
FROM pairs GROUP BY 1
