WITH logged AS (
    SELECT coalesce(source_file, 'unknown') AS source_file, count(*) AS attempts,
        count(*) FILTER (status = 'error') AS errors, sum(records_loaded)::BIGINT AS loaded,
        first(status ORDER BY loaded_at DESC, id DESC) AS last_status
    FROM load_log GROUP BY 1
), found AS (
    SELECT coalesce(_source_file, 'unknown') AS source_file, count(*) AS present FROM stored_orders GROUP BY 1
)
SELECT source_file, coalesce(attempts, 0) AS attempts, coalesce(errors, 0) AS errors,
    coalesce(loaded, 0) AS logged_rows, coalesce(present, 0) AS stored_rows,
    stored_rows - logged_rows AS difference, last_status
FROM logged FULL JOIN found USING (source_file)
