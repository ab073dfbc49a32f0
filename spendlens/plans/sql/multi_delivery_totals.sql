WITH first_batch AS (
    FROM computing_lines WHERE order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file) = 1
), deliveries AS (
    FROM first_batch QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id, delivery_number)
)
SELECT order_id, count(*) AS delivery_count, coalesce(sum(delivery_quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(subtotal_pen), 0)::DECIMAL(28, 4) AS total_subtotal,
    arg_max(coalesce(subtotal_pen, 0), line_id)::DECIMAL(18, 4) AS kept_subtotal,
    (total_subtotal - kept_subtotal)::DECIMAL(28, 4) AS omitted_subtotal
FROM deliveries GROUP BY order_id HAVING count(*) >= 2
