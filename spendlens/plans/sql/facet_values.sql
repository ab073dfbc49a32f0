SELECT DISTINCT filter_id, facet, value
FROM (
    SELECT filter_id, order_year::VARCHAR AS year,
        if(len(years) = 0 OR list_contains(years, order_year), order_quarter::VARCHAR, NULL) AS quarter,
        delivery_department AS department, framework_code AS framework, product_category AS category
    FROM filter_sets, orders
) UNPIVOT (value FOR facet IN (year, quarter, department, framework, category))
