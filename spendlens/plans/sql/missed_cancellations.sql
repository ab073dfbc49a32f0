SELECT order_id, old.order_status AS stored_status, latest.order_status AS new_status,
    latest._extracted_at AS seen_at, old.supplier_name, old.entity_name, old.subtotal_pen
FROM active AS old JOIN newest_staged AS latest USING (order_id)
WHERE latest.order_status ILIKE '%ANUL%' AND coalesce(latest._extracted_at > old._extracted_at, true)
