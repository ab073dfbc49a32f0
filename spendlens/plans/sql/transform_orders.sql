SELECT row_number, framework_code, supplier_ruc, supplier_name, entity_ruc, entity_name, executing_unit,
    procedure, purchase_type, order_id, order_status, published_date, accepted_date, framework_agreement,
    supplier_ubigeo, catalog, category, product_description, product_brand, part_number, delivery_number,
    delivery_department, delivery_province, delivery_district, delivery_quantity, unit_price_pen, subtotal_pen,
    _source_file, _extracted_at, _pipeline_version, order_year, order_month, order_quarter, order_ym, value_tier,
    is_cancelled, COLUMNS('^flag_'), product_category, spec_processor, spec_ram, spec_storage, spec_model,
    spec_processor_brand, spec_processor_sku
FROM transformed
