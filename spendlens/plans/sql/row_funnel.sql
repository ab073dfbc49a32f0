SELECT _extracted_at AS extracted_at, _source_file AS source_file, count(*) AS rows_in,
    count_if(COLUMNS('^flag_'))::BIGINT,
    count(*) FILTER (NOT is_priced) AS dropped_price,
    count(*) FILTER (is_priced AND NOT is_computer) AS dropped_category,
    count(*) FILTER (is_priced AND is_computer) - count(DISTINCT [order_id]) FILTER (is_priced AND is_computer)
        AS dropped_duplicate,
    count(DISTINCT [order_id]) FILTER (is_priced AND is_computer) AS rows_out
FROM judged_lines GROUP BY 1, 2
