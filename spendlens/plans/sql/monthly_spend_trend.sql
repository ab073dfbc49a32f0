SELECT strftime(published_date, '%Y-%m') AS month, count(*) AS order_count,
    round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_spend_pen,
    (sign(sum(subtotal_pen)) * ((abs(sum(subtotal_pen) * 10000)::HUGEINT // count(subtotal_pen) + 50) // 100)
        * 0.01)::DECIMAL(28, 2) AS avg_order_value_pen
FROM stored_orders
WHERE published_date IS NOT NULL AND subtotal_pen <> 0 AND NOT coalesce(order_status ILIKE '%ANUL%', false)
GROUP BY 1 ORDER BY 1
