SELECT make_timestamp(epoch_us(_extracted_at))::DATE AS day, count(*) AS line_count,
    count_if(COLUMNS('^flag_'))::BIGINT,
    count(*) FILTER (flag_zero_value OR flag_negative_value OR flag_future_date OR flag_missing_supplier
        OR flag_missing_entity) AS flagged_lines,
    100 * flagged_lines / line_count AS flagged_pct
FROM lines GROUP BY 1
