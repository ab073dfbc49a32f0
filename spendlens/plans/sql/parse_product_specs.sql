SELECT line_id, product_category, spec_processor, spec_ram, spec_storage, spec_model FROM lines
