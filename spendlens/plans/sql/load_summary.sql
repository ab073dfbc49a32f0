SELECT (SELECT count(*) FROM new_orders) AS records_loaded,
    (SELECT count(*) FROM staged_orders) - (SELECT count(*) FROM new_orders) AS records_skipped,
    count(*) AS total_records,
    round(coalesce(sum(subtotal_pen) FILTER (NOT coalesce(order_status ILIKE '%ANUL%', false)), 0), 2)::DECIMAL(28, 2)
        AS total_spend_pen
FROM loaded_orders
