SELECT order_ym, variable, value
FROM (SELECT order_ym, count_if(COLUMNS('^flag_'))::BIGINT FROM quality_view WHERE order_ym IS NOT NULL GROUP BY 1)
UNPIVOT (value FOR variable IN (COLUMNS('^flag_')))
