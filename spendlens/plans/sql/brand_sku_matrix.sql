WITH surviving AS (
    FROM maker_sku_cells
    WHERE spec_processor_sku IN (
        SELECT spec_processor_sku FROM maker_sku_cells GROUP BY 1 ORDER BY sum(unit_count) DESC, 1 LIMIT 10)
    AND product_brand IN (
        SELECT product_brand FROM maker_sku_cells GROUP BY 1 ORDER BY sum(unit_count) DESC, 1 LIMIT 10)
)
SELECT spec_processor_sku, product_brand, coalesce(unit_count, 0) AS unit_count
FROM (SELECT DISTINCT spec_processor_sku FROM surviving) CROSS JOIN (SELECT DISTINCT product_brand FROM surviving)
LEFT JOIN surviving USING (spec_processor_sku, product_brand)
