WITH shares AS (
    SELECT delivery_department, order_year, supplier_name, sum(subtotal_pen) AS spend,
        100 * spend::DOUBLE / sum(spend) OVER (PARTITION BY delivery_department, order_year) AS share,
        row_number() OVER (PARTITION BY delivery_department, order_year ORDER BY spend DESC, supplier_name) AS rank
    FROM active
    WHERE subtotal_pen > 0 AND delivery_department IS NOT NULL AND order_year IS NOT NULL AND supplier_name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT delivery_department, order_year, count(*) AS supplier_count, sum(spend)::DECIMAL(28, 4) AS total_spend,
    arg_min(supplier_name, rank) AS top_supplier, sum(share) FILTER (rank <= 5) AS top5_pct, sum(share * share) AS hhi
FROM shares GROUP BY 1, 2
