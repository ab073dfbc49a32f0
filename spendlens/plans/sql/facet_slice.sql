SELECT filter_id, order_id, order_year, order_quarter, delivery_department, framework_code, product_category,
    subtotal_pen
FROM selected
