WITH versions AS (
    SELECT *, strftime(make_timestamp(epoch_us(_extracted_at)), '%Y-%m') AS seen_in
    FROM (FROM stored_orders UNION ALL BY NAME FROM staged_orders)
    WHERE order_id IS NOT NULL AND _extracted_at IS NOT NULL
), month_ends AS (
    SELECT DISTINCT seen_in AS as_of_month FROM versions
), standing AS (
    SELECT as_of_month, strftime(published_date, '%Y-%m') AS month, subtotal_pen, order_status
    FROM month_ends JOIN versions ON seen_in <= as_of_month
    QUALIFY row_number() OVER (PARTITION BY order_id, as_of_month
        ORDER BY _extracted_at DESC, staged_id IS NULL DESC, _source_file DESC, staged_id DESC) = 1
), counted AS (
    FROM standing WHERE month IS NOT NULL AND subtotal_pen <> 0 AND NOT coalesce(order_status ILIKE '%ANUL%', false)
), figures AS (
    SELECT month, as_of_month, count(subtotal_pen) AS order_count, coalesce(sum(subtotal_pen), 0) AS total_spend
    FROM (SELECT DISTINCT month FROM counted) CROSS JOIN month_ends LEFT JOIN counted USING (month, as_of_month)
    GROUP BY ALL
)
SELECT *, order_count - lag(order_count, 1, 0) OVER earlier AS count_change,
    total_spend - lag(total_spend, 1, 0) OVER earlier AS spend_change
FROM figures WINDOW earlier AS (PARTITION BY month ORDER BY as_of_month)
QUALIFY count_change <> 0 OR spend_change <> 0
