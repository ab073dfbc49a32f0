WITH reloaded AS (
    FROM staged_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file, staged_id) = 1
), batches AS (
    SELECT DISTINCT _extracted_at, _source_file FROM staged_orders
    -- A load without any rows is audited as one batch from an unknown source.
    UNION ALL SELECT NULL, NULL WHERE NOT EXISTS (FROM staged_orders)
)
SELECT 'stored_orders' AS table_name, (SELECT count(*) FROM stored_orders) AS rows_before, count(*) AS rows_after,
    coalesce(sum(subtotal_pen), 0)::DECIMAL(28, 4) AS total_after
FROM reloaded
UNION ALL
SELECT 'load_log', (SELECT count(*) FROM load_log), count(*), (SELECT count(*) FROM reloaded) FROM batches
UNION ALL
SELECT 'quality_flags', (SELECT count(*) FROM quality_flags), count(*), (SELECT count(*) FROM staged_orders)
FROM batches
