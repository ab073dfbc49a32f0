WITH given AS (
    FROM (SELECT line_id, COLUMNS('_date$|_pen$|_ruc$|_quantity$') IS NOT NULL FROM export_lines)
    UNPIVOT (was_given FOR field IN (COLUMNS(* EXCLUDE (line_id))))
), parsed AS (
    FROM (SELECT line_id, COLUMNS('_date$|_pen$|_ruc$|_quantity$') IS NOT NULL FROM clean_lines)
    UNPIVOT (was_parsed FOR field IN (COLUMNS(* EXCLUDE (line_id))))
), specs AS (
    FROM (SELECT raw.product_description IS NOT NULL AS was_given, COLUMNS('^spec_') IS NOT NULL
          FROM computing_lines JOIN export_lines AS raw USING (line_id))
    UNPIVOT (was_parsed FOR field IN (COLUMNS('^spec_')))
), fields AS (
    SELECT unnest(['published_date', 'accepted_date', 'unit_price_pen', 'subtotal_pen', 'delivery_quantity',
        'supplier_ruc', 'entity_ruc', 'spec_processor', 'spec_ram', 'spec_storage', 'spec_model',
        'spec_processor_brand', 'spec_processor_sku']) AS field
)
SELECT field, count(was_parsed) AS row_count, count(*) FILTER (was_parsed) AS parsed_count,
    count(*) FILTER (NOT was_parsed) AS null_count, count(*) FILTER (was_given AND NOT was_parsed) AS lost_count
FROM (FROM given JOIN parsed USING (line_id, field) UNION ALL BY NAME FROM specs UNION ALL BY NAME FROM fields)
GROUP BY 1
