SELECT line_id, row_number, supplier_ruc, entity_ruc, delivery_number, delivery_quantity, unit_price_pen, subtotal_pen
FROM line_numbers
