WITH sizes AS (
    SELECT category, order_year, delivery_quantity AS units,
        TRY_CAST(replace(regexp_extract(COLUMNS(['spec_ram', 'spec_storage']),
            '^(\d+(?:[.,]\d+)?)[\s\v\x85\pZ]*[GT]B', 1), ',', '.') AS DOUBLE)
        * if(regexp_matches(COLUMNS(['spec_ram', 'spec_storage']), '^[\d.,]+[\s\v\x85\pZ]*TB'), 1000, 1)
    FROM active WHERE category IS NOT NULL AND order_year IS NOT NULL AND delivery_quantity > 0
)
SELECT category, order_year, sum(units)::BIGINT AS unit_count,
    coalesce(sum(units) FILTER (spec_ram IS NOT NULL), 0)::BIGINT AS ram_units,
    coalesce(sum(units) FILTER (spec_storage IS NOT NULL), 0)::BIGINT AS storage_units,
    sum(spec_ram * units) / ram_units AS avg_ram_gb, sum(spec_storage * units) / storage_units AS avg_storage_gb
FROM sizes GROUP BY 1, 2
