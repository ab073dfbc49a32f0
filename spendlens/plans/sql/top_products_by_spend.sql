SELECT product_category, spec_model, count(*) AS order_count,
    round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_spend_pen,
    (sign(sum(unit_price_pen)) * ((abs(sum(unit_price_pen) * 10000)::HUGEINT // count(unit_price_pen) + 50) // 100)
        * 0.01)::DECIMAL(28, 2) AS avg_unit_price_pen
FROM active WHERE spec_model IS NOT NULL
GROUP BY 1, 2 ORDER BY total_spend_pen DESC, 1 NULLS LAST, 2 LIMIT 10
