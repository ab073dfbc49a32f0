SELECT spec_ram, count(order_id) AS order_count
FROM default_view WHERE spec_ram IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
