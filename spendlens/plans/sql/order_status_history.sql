WITH sightings AS (
    FROM (FROM staged_orders UNION ALL BY NAME FROM stored_orders)
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL AND _extracted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, _extracted_at ORDER BY staged_id DESC NULLS LAST) = 1
), openings AS (
    FROM sightings
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY _extracted_at)
)
SELECT order_id, (row_number() OVER history)::INT AS version, order_status, _extracted_at AS valid_from,
    lead(_extracted_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM openings WINDOW history AS (PARTITION BY order_id ORDER BY _extracted_at)
