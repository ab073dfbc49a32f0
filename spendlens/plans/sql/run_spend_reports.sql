WITH grouped AS (
    SELECT unnest([
        {'report': 'monthly_spend_trend', 'label': order_ym, 'detail': NULL},
        {'report': 'top_suppliers', 'label': supplier_name, 'detail': supplier_ruc::VARCHAR},
        {'report': 'top_entities', 'label': entity_name, 'detail': entity_ruc::VARCHAR},
        {'report': 'spend_by_value_tier', 'label': value_tier, 'detail': NULL},
        {'report': 'spend_by_department', 'label': delivery_department, 'detail': NULL},
        {'report': 'top_products_by_spend', 'label': spec_model, 'detail': product_category},
        {'report': 'processor_brand_share', 'label': spec_processor_brand, 'detail': NULL}
    ], recursive := true), subtotal_pen, unit_price_pen, entity_name
    FROM active
), figures AS (
    SELECT report, label, detail, count(*) AS order_count,
        round(sum(subtotal_pen), 2)::DECIMAL(28, 2) AS total_spend_pen,
        CASE WHEN report = 'spend_by_department' THEN count(DISTINCT entity_name)
        WHEN report IN ('spend_by_value_tier', 'processor_brand_share')
        THEN (count(*) * 10000 // sum(count(*)) OVER (PARTITION BY report) + 5) // 10 * 0.10
        ELSE sign(sum(averaged)) * ((abs(sum(averaged) * 10000)::HUGEINT // count(averaged) + 50) // 100) * 0.01
        END::DECIMAL(28, 2) AS measure
    FROM (SELECT *, if(report = 'top_products_by_spend', unit_price_pen, subtotal_pen) AS averaged FROM grouped)
    WHERE label IS NOT NULL GROUP BY 1, 2, 3
)
SELECT report,
    row_number() OVER (PARTITION BY report ORDER BY
        CASE report WHEN 'monthly_spend_trend' THEN 0 WHEN 'processor_brand_share' THEN order_count
            ELSE total_spend_pen END DESC,
        if(report = 'top_products_by_spend', NULL, TRY_CAST(detail AS BIGINT)) NULLS LAST, detail NULLS LAST, label
    )::INT AS position,
    label, detail, order_count, total_spend_pen, measure
FROM figures
QUALIFY CASE WHEN report LIKE 'top%' THEN position <= 10 WHEN report = 'spend_by_department' THEN position <= 15
    ELSE true END
