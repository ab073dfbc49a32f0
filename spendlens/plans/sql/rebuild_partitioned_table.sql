SELECT order_year, order_quarter, count(*) AS order_count,
    coalesce(sum(subtotal_pen), 0)::DECIMAL(28, 4) AS total_spend,
    min(published_date) AS first_published, max(published_date) AS last_published,
    count(*) FILTER (is_cancelled) AS cancelled_count,
    count(*) FILTER (flag_zero_value OR flag_negative_value OR flag_future_date OR flag_missing_supplier
        OR flag_missing_entity) AS flagged_count,
    count(spec_model) AS model_count
FROM orders GROUP BY 1, 2
