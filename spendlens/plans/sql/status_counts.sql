SELECT order_status AS status, count(*) AS count
FROM default_view WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
