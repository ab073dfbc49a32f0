WITH
-- The extracted lines, cleaned one kind of column at a time. [\s\v\x85\pZ] is Unicode white space.
line_text AS (
    SELECT line_id, nullif(nullif(nullif(upper(regexp_replace(
        COLUMNS(['supplier_name', 'entity_name', 'executing_unit', 'procedure', 'purchase_type', 'order_status',
                 'framework_agreement', 'catalog', 'category', 'product_description', 'product_brand',
                 'delivery_department', 'delivery_province', 'delivery_district']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ''), 'NAN'), 'NONE')
    FROM export_lines
),
date_texts AS (
    SELECT line_id, field, regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS text
    FROM export_lines UNPIVOT INCLUDE NULLS (text FOR field IN (published_date, accepted_date))
),
date_values AS (
    SELECT line_id, field,
        CASE WHEN regexp_full_match(
            text, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?|\d{4}-\d\d-\d\d([ T]\d\d?:\d\d(:\d\d)?)?')
        THEN try_strptime(replace(text, 'T', ' '), ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S',
                                                    '%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        END AS value
    FROM date_texts
),
line_dates AS (
    FROM date_values PIVOT (first(value) FOR field IN ('published_date', 'accepted_date'))
),
line_numbers AS (
    SELECT line_id,
        TRY_CAST(regexp_extract(regexp_replace(
            COLUMNS(['row_number', 'supplier_ruc', 'entity_ruc', 'delivery_number', 'delivery_quantity']),
            '[.\s\v\x85\pZ]', '', 'g'), '^([+-]?\d+)(,0+)?$', 1) AS BIGINT),
        TRY_CAST(replace(regexp_extract(regexp_replace(
            COLUMNS(['unit_price_pen', 'subtotal_pen']),
            '[.\s\v\x85\pZ]', '', 'g'), '^(?:S/)?([+-]?\d+(,\d+)?)$', 1), ',', '.') AS DECIMAL(18, 4))
    FROM export_lines
),
clean_lines AS (
    FROM (SELECT line_id, order_id, framework_code, supplier_ubigeo, part_number,
                 _source_file, _extracted_at, _pipeline_version FROM export_lines)
    JOIN line_text USING (line_id) JOIN line_dates USING (line_id) JOIN line_numbers USING (line_id)
),

-- Clean rows of all three stages with their derived columns; `stage` says where a row is from.
clean_rows AS NOT MATERIALIZED (
    SELECT 'lines' AS stage, * FROM clean_lines
    UNION ALL BY NAME SELECT 'staged' AS stage, * FROM staged_orders
    UNION ALL BY NAME SELECT 'stored' AS stage, * FROM stored_orders
),
-- There is no lookahead here, so the UNIDAD of the optical drive is masked as chr(1) for matching.
-- In the patterns, ~ stands for white space.
masked_sheets AS NOT MATERIALIZED (
    SELECT *, regexp_replace(
        upper(regexp_replace(product_description, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
        'UNIDAD([\s\v\x85\pZ]+OPTICA)', chr(1) || '\1', 'g') AS sheet
    FROM clean_rows
),
matched_sheets AS NOT MATERIALIZED (
    SELECT *,
        replace('[~]*:[~]*([^~].*?)(?:$|[~]+UNIDAD|[~]+(?:PROCESADOR|RAM|ALMACENAMIENTO|PANTALLA|LAN|WLAN|BLUETOOTH'
            || '|USB|VGA|HDMI|SIST\. OPER|BATERIA|PESO|\x01 OPTICA|CAMARA WEB|TECLADO|MOUSE'
            || '|SUITE OFIMATICA(?:[~]+PRE-INSTALADA)?|G\. F|SIST\. MANEJO RAEE)[~]*:)', '~', '\s\v\x85\pZ') AS to_stop,
        regexp_extract(sheet, replace('^(.+?)[~]*:', '~', '\s\v\x85\pZ'), 1) AS product_category,
        regexp_extract(sheet, 'PROCESADOR' || to_stop, 1) AS spec_processor,
        regexp_extract(sheet, 'RAM' || to_stop, 1) AS spec_ram,
        regexp_extract(sheet, 'ALMACENAMIENTO' || to_stop, 1) AS spec_storage,
        regexp_extract(sheet, replace('UNIDAD[~]+([^~].*?)[~]+SIST\. MANEJO RAEE', '~', '\s\v\x85\pZ'), 1) AS spec_model
    FROM masked_sheets
),
spec_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (sheet, to_stop, product_category, spec_processor, spec_ram, spec_storage, spec_model),
        nullif(replace(COLUMNS('^(?:product_category|spec_.*)$'), chr(1), 'UNIDAD'), '')
    FROM matched_sheets
),
enriched_rows AS NOT MATERIALIZED (
    SELECT *,
        year(published_date)::INT AS order_year,
        month(published_date)::INT AS order_month,
        quarter(published_date)::INT AS order_quarter,
        strftime(published_date, '%Y-%m') AS order_ym,
        CASE WHEN subtotal_pen < 0 OR subtotal_pen >= 1000000 THEN 'mega'
             WHEN subtotal_pen < 10000 THEN 'micro'
             WHEN subtotal_pen < 100000 THEN 'small'
             WHEN subtotal_pen < 500000 THEN 'medium'
             WHEN subtotal_pen < 1000000 THEN 'large' END AS value_tier,
        coalesce(order_status ILIKE '%ANUL%', false) AS is_cancelled,
        coalesce(subtotal_pen = 0, true) AS flag_zero_value,
        coalesce(subtotal_pen < 0, false) AS flag_negative_value,
        coalesce(published_date > TIMESTAMP '2024-07-01', false) AS flag_future_date,
        supplier_name IS NULL AND supplier_ruc IS NULL AS flag_missing_supplier,
        entity_name IS NULL AND entity_ruc IS NULL AS flag_missing_entity,
        replace('^(?:\pN+[~]*X[~]*)?(INTEL|AMD)[~]+(.+)$', '~', '\s\v\x85\pZ') AS branded,
        nullif(regexp_extract(spec_processor, branded, 1), '') AS spec_processor_brand,
        nullif(regexp_extract(spec_processor, branded, 2), '') AS spec_processor_sku
    FROM spec_rows
),
lines AS (SELECT * EXCLUDE (stage, branded, staged_id) FROM enriched_rows WHERE stage = 'lines'),
staged AS (SELECT * EXCLUDE (stage, branded, line_id) FROM enriched_rows WHERE stage = 'staged'),
orders AS (SELECT * EXCLUDE (stage, branded, line_id, staged_id) FROM enriched_rows WHERE stage = 'stored'),

-- Transforming and loading.
judged_lines AS (
    SELECT *, coalesce(unit_price_pen <> 0, false) AS is_priced,
        coalesce(category IN ('COMPUTADORA DE ESCRITORIO', 'COMPUTADORA PORTATIL', 'COMPUTADORA TODO EN UNO',
                              'ESTACION DE TRABAJO', 'ESTACION DE TRABAJO PORTATIL'), false) AS is_computer
    FROM lines
),
computing_lines AS (SELECT * EXCLUDE (is_priced, is_computer) FROM judged_lines WHERE is_priced AND is_computer),
transformed AS (
    SELECT * EXCLUDE (line_id) FROM computing_lines
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file, line_id DESC) = 1
),
newest_staged AS (
    SELECT * EXCLUDE (staged_id) FROM staged_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at DESC, _source_file DESC, staged_id DESC) = 1
),
new_orders AS (
    SELECT * EXCLUDE (staged_id) FROM staged_orders AS incoming
    WHERE NOT EXISTS (FROM stored_orders AS old WHERE old.order_id IS NOT DISTINCT FROM incoming.order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _extracted_at, _source_file, staged_id) = 1
),
loaded_orders AS (FROM stored_orders UNION ALL BY NAME FROM new_orders),

-- What the reports and the dashboard see.
active AS (FROM orders WHERE NOT is_cancelled AND NOT flag_zero_value),
vacant AS (
    SELECT count(published_date) = 0 AS no_dates, count(delivery_department) = 0 AS no_departments,
           count(framework_code) = 0 AS no_frameworks, count(product_category) = 0 AS no_categories
    FROM orders
),
quality_view AS (
    SELECT orders.* FROM orders, vacant
    WHERE (published_date IS NOT NULL OR no_dates) AND (delivery_department IS NOT NULL OR no_departments)
      AND (framework_code IS NOT NULL OR no_frameworks) AND (product_category IS NOT NULL OR no_categories)
),
default_view AS (FROM quality_view WHERE NOT is_cancelled AND NOT flag_zero_value),
selected AS (
    SELECT filter_id, orders.* FROM filter_sets, orders, vacant
    WHERE if(len(years) = 0, order_year IS NOT NULL OR no_dates, list_contains(years, order_year))
      AND if(len(quarters) = 0, order_quarter IS NOT NULL OR no_dates, list_contains(quarters, order_quarter))
      AND if(len(departments) = 0, delivery_department IS NOT NULL OR no_departments,
             list_contains(departments, delivery_department))
      AND if(len(frameworks) = 0, framework_code IS NOT NULL OR no_frameworks,
             list_contains(frameworks, framework_code))
      AND if(len(categories) = 0, product_category IS NOT NULL OR no_categories,
             list_contains(categories, product_category))
      AND NOT (exclude_cancelled AND is_cancelled) AND NOT (exclude_zero AND flag_zero_value)
),
maker_sku_cells AS (
    SELECT product_brand, spec_processor_sku, coalesce(sum(delivery_quantity), 0)::BIGINT AS unit_count
    FROM default_view WHERE product_brand IS NOT NULL AND spec_processor_sku IS NOT NULL GROUP BY ALL
)
