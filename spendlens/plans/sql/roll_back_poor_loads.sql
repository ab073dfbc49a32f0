WITH poor AS (
    SELECT DISTINCT source_file AS _source_file FROM load_log JOIN quality_flags USING (run_id, loaded_at)
    WHERE status = 'success' AND total_records > 0 AND total_records < 5 * greatest(
        flag_zero_value, flag_negative_value, flag_future_date, flag_missing_supplier, flag_missing_entity)
), sound AS (
    FROM staged_orders ANTI JOIN poor USING (_source_file)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file, staged_id) = 1
)
SELECT order_id, 'kept' AS action, _source_file AS previous_source_file, order_status, published_date,
    supplier_ruc, entity_ruc, subtotal_pen, _source_file, _extracted_at
FROM stored_orders ANTI JOIN poor USING (_source_file)
UNION ALL
SELECT old.order_id, if(new.staged_id IS NULL, 'withdrawn', 'replaced'), old._source_file, new.order_status,
    new.published_date, new.supplier_ruc, new.entity_ruc, new.subtotal_pen, new._source_file, new._extracted_at
FROM (FROM stored_orders SEMI JOIN poor USING (_source_file)) AS old
LEFT JOIN sound AS new ON new.order_id IS NOT DISTINCT FROM old.order_id
