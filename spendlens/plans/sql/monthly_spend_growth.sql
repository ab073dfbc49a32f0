WITH months AS (
    SELECT delivery_department, date_trunc('month', published_date) AS start, sum(subtotal_pen)::DECIMAL(28, 4) AS spend
    FROM active WHERE delivery_department IS NOT NULL AND published_date IS NOT NULL GROUP BY 1, 2
), pairs AS (
    SELECT delivery_department, own.start, own.spend, earlier.spend AS earlier_spend,
        date_diff('month', earlier.start, own.start) AS gap
    FROM months AS own JOIN months AS earlier USING (delivery_department)
)
SELECT delivery_department, strftime(start, '%Y-%m') AS month, spend AS total_spend,
    coalesce(sum(earlier_spend) FILTER (gap = 1), 0)::DECIMAL(28, 4) AS previous_month_spend,
    coalesce(sum(earlier_spend) FILTER (gap = 12), 0)::DECIMAL(28, 4) AS previous_year_spend,
    if(previous_month_spend > 0, 100 * (spend - previous_month_spend)::DOUBLE / previous_month_spend, NULL)
        AS month_growth_pct,
    if(previous_year_spend > 0, 100 * (spend - previous_year_spend)::DOUBLE / previous_year_spend, NULL)
        AS year_growth_pct,
    (sum(earlier_spend) FILTER (gap BETWEEN 0 AND 11))::DECIMAL(28, 4) AS trailing_year_spend
FROM pairs GROUP BY 1, 2, 3
