SELECT line_id, spec_processor, spec_processor_brand, spec_processor_sku FROM lines
