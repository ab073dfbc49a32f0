SELECT order_id, line_id, order_status, delivery_number, subtotal_pen, _source_file, _extracted_at,
    count(*) OVER (PARTITION BY order_id) - 1 AS lines_dropped
FROM export_lines
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file, line_id DESC) = 1
