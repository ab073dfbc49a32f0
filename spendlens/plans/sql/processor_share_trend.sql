WITH shares AS (
    SELECT category, order_year, order_quarter, spec_processor_brand AS brand,
        sum(delivery_quantity)::BIGINT AS unit_count, sum(subtotal_pen)::DECIMAL(28, 4) AS total_spend,
        100 * unit_count / sum(unit_count) OVER (PARTITION BY category, order_year, order_quarter) AS unit_share_pct
    FROM active
    WHERE category IS NOT NULL AND order_year IS NOT NULL AND delivery_quantity > 0 AND spec_processor_brand IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, unit_share_pct - (
    SELECT sum(if(earlier.brand = own.brand, earlier.unit_share_pct, 0)) FROM shares AS earlier
    WHERE earlier.category = own.category
      AND earlier.order_year * 4 + earlier.order_quarter = own.order_year * 4 + own.order_quarter - 1
) AS share_change
FROM shares AS own
