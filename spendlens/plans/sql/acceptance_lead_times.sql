WITH waits AS (
    SELECT supplier_ruc, (epoch_us(accepted_date) - epoch_us(published_date)) / 3600e6 AS hours
    FROM stored_orders WHERE supplier_ruc IS NOT NULL
)
SELECT supplier_ruc, count(*) AS order_count, count(*) FILTER (hours IS NULL) AS undated_count,
    count(*) FILTER (hours < 0) AS backdated_count, count(*) FILTER (hours >= 0) AS timed_count,
    avg(hours) FILTER (hours >= 0) AS avg_hours, quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
    quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM waits GROUP BY 1
