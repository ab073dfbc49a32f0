SELECT value_tier AS tier, list_position(['micro', 'small', 'medium', 'large', 'mega'], value_tier) AS tier_order,
    count(*) AS count
FROM default_view GROUP BY 1 ORDER BY 2
