WITH small AS (
    SELECT entity_ruc, supplier_ruc, category, published_date::DATE AS day, subtotal_pen
    FROM active WHERE subtotal_pen > 0 AND subtotal_pen < 100000
)
SELECT entity_ruc, supplier_ruc, category, min(day) AS first_day, last_day, count(*) AS order_count,
    sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend
FROM (SELECT DISTINCT entity_ruc, supplier_ruc, category, day AS last_day FROM small)
JOIN small USING (entity_ruc, supplier_ruc, category)
WHERE last_day - day BETWEEN 0 AND 6
GROUP BY entity_ruc, supplier_ruc, category, last_day
HAVING total_spend >= 100000
