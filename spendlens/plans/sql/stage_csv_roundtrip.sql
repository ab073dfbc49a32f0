SELECT * REPLACE (
    nullif(framework_code, '') AS framework_code,
    nullif(order_id, '') AS order_id,
    nullif(supplier_ubigeo, '') AS supplier_ubigeo,
    nullif(part_number, '') AS part_number,
    nullif(supplier_name, '') AS supplier_name,
    nullif(entity_name, '') AS entity_name,
    nullif(executing_unit, '') AS executing_unit,
    nullif(procedure, '') AS procedure,
    nullif(purchase_type, '') AS purchase_type,
    nullif(order_status, '') AS order_status,
    nullif(framework_agreement, '') AS framework_agreement,
    nullif(catalog, '') AS catalog,
    nullif(category, '') AS category,
    nullif(product_description, '') AS product_description,
    nullif(product_brand, '') AS product_brand,
    nullif(delivery_department, '') AS delivery_department,
    nullif(delivery_province, '') AS delivery_province,
    nullif(delivery_district, '') AS delivery_district,
    nullif(_source_file, '') AS _source_file,
    nullif(_pipeline_version, '') AS _pipeline_version
) FROM staged_orders
