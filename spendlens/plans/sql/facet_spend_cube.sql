SELECT grouping(order_year, order_quarter, delivery_department, framework_code, product_category)::INT AS level,
    order_year, order_quarter, delivery_department, framework_code, product_category, count(*) AS order_count,
    sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend, count(DISTINCT supplier_name) AS unique_suppliers
FROM default_view
GROUP BY CUBE (order_year, order_quarter, delivery_department, framework_code, product_category)
HAVING count(*) > 0
