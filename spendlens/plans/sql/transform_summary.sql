SELECT 'totals' AS section, 'records' AS item, count(*)::DECIMAL(28, 2) AS value FROM transformed
UNION ALL
SELECT 'totals', 'total_spend', round(coalesce(sum(subtotal_pen), 0), 2)::DECIMAL(28, 2) FROM transformed
UNION ALL
SELECT 'totals', 'avg_order_value',
    (sign(sum(subtotal_pen)) * ((abs(sum(subtotal_pen) * 10000)::HUGEINT // count(subtotal_pen) + 50) // 100)
        * 0.01)::DECIMAL(28, 2)
FROM transformed WHERE subtotal_pen <> 0
UNION ALL
SELECT 'year', order_year::VARCHAR, count(*) FROM transformed WHERE order_year IS NOT NULL GROUP BY 2
UNION ALL
(SELECT 'department', delivery_department, count(*) FROM transformed WHERE delivery_department IS NOT NULL
 GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 3)
UNION ALL
SELECT 'tier', value_tier, count(*) FROM transformed WHERE value_tier IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'flag', flag, flagged
FROM (SELECT coalesce(count_if(COLUMNS('^flag_')), 0)::BIGINT FROM transformed) UNPIVOT (flagged FOR flag IN (COLUMNS(*)))
