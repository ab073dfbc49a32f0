WITH facts AS (
    SELECT {
        'dtype': typeof(any_value(COLUMNS(* EXCLUDE (staged_id)))),
        'total': count(*),
        'filled': count(COLUMNS(* EXCLUDE (staged_id))),
        'unique_count': count(DISTINCT COLUMNS(* EXCLUDE (staged_id))),
        'sample': arg_min(COLUMNS(* EXCLUDE (staged_id)), staged_id)::VARCHAR
    }
    FROM staged_orders
), per_column AS (
    SELECT name, unnest(fact) FROM facts UNPIVOT (fact FOR name IN (COLUMNS(*)))
)
SELECT name AS "column",
    CASE dtype WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(dtype) END AS dtype,
    total - filled AS null_count,
    (round_even(10000 * (total - filled) / nullif(total, 0), 0)::BIGINT * 0.01)::DECIMAL(5, 2) AS null_pct,
    unique_count, if(dtype LIKE 'TIMESTAMP%', sample[:19], sample) AS sample_value
FROM per_column
