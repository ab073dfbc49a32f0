WITH counts AS (
    SELECT filter_sets.filter_id, count(selected.filter_id) AS orders, coalesce(count_if(COLUMNS('^flag_')), 0)::BIGINT
    FROM filter_sets LEFT JOIN selected ON selected.filter_id = filter_sets.filter_id GROUP BY 1
), labels (flag, label) AS (
    VALUES ('flag_zero_value', 'Zero Value'), ('flag_negative_value', 'Negative Value'),
        ('flag_future_date', 'Future Date'), ('flag_missing_supplier', 'Missing Supplier'),
        ('flag_missing_entity', 'Missing Entity')
)
SELECT filter_id, flag, label, flagged_count, if(orders = 0, 0, 100 * flagged_count / orders) AS pct_of_records,
    flagged_count > 0 AS any_flagged
FROM (FROM counts UNPIVOT (flagged_count FOR flag IN (COLUMNS('^flag_')))) JOIN labels USING (flag)
