SELECT supplier_name, sum(subtotal_pen)::DECIMAL(28, 4) AS total_value,
    format('S/. {:,}', round_even(sum(subtotal_pen), 0)::BIGINT) AS label
FROM default_view WHERE supplier_name IS NOT NULL GROUP BY 1
QUALIFY row_number() OVER (ORDER BY total_value DESC, supplier_name) <= 15
ORDER BY total_value, supplier_name DESC
