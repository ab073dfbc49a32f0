WITH suppliers AS (
    SELECT sum(subtotal_pen) AS spend, row_number() OVER (ORDER BY sum(subtotal_pen) DESC) AS rank
    FROM default_view WHERE supplier_name IS NOT NULL GROUP BY supplier_name
)
SELECT coalesce(sum(spend) FILTER (rank <= 5), 0)::DECIMAL(28, 4) AS top5_spend,
    coalesce(sum(spend) FILTER (rank > 5), 0)::DECIMAL(28, 4) AS other_spend,
    coalesce(sum(spend), 0)::DECIMAL(28, 4) AS total_spend,
    if(total_spend = 0, 0, 100 * top5_spend::DOUBLE / total_spend::DOUBLE) AS top5_pct
FROM suppliers
