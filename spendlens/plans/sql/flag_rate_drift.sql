SELECT id, flag, loaded_at, coalesce(flagged, 0) / total_records AS rate,
    sum(coalesce(flagged, 0)) OVER earlier / sum(total_records) OVER earlier AS baseline_rate,
    rate / nullif(baseline_rate, 0) AS lift
FROM quality_flags UNPIVOT INCLUDE NULLS (flagged FOR flag IN (COLUMNS('^flag_')))
WHERE total_records > 0
WINDOW earlier AS (PARTITION BY flag ORDER BY loaded_at, id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
