WITH RECURSIVE aliases AS (
    SELECT supplier_ruc, supplier_name, sum(subtotal_pen) AS spend
    FROM stored_orders WHERE supplier_ruc IS NOT NULL GROUP BY 1, 2
), links AS (
    SELECT DISTINCT one.supplier_ruc AS source, other.supplier_ruc AS target
    FROM aliases AS one JOIN aliases AS other USING (supplier_name)
), reachable (supplier_ruc, reached) AS (
    SELECT supplier_ruc, supplier_ruc FROM aliases
    UNION
    SELECT supplier_ruc, target FROM reachable JOIN links ON source = reached
), members AS (
    SELECT supplier_ruc, min(reached) AS group_ruc FROM reachable GROUP BY 1
), firms AS (
    SELECT group_ruc, count(DISTINCT supplier_ruc) AS group_size, count(DISTINCT supplier_name) AS name_count,
        coalesce(sum(spend), 0)::DECIMAL(28, 4) AS group_spend
    FROM aliases JOIN members USING (supplier_ruc) GROUP BY 1
)
FROM members JOIN firms USING (group_ruc)
