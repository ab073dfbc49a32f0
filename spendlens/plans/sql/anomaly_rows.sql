SELECT flag, order_id, entity_name, supplier_name, subtotal_pen, published_date
FROM quality_view UNPIVOT (is_set FOR flag IN (COLUMNS('^flag_')))
WHERE is_set
QUALIFY row_number() OVER (PARTITION BY flag ORDER BY order_id NULLS LAST) <= 100
