SELECT spec_storage, count(order_id) AS order_count
FROM default_view WHERE spec_storage IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
