WITH updates AS (
    SELECT incoming.* FROM newest_staged AS incoming
    JOIN stored_orders AS old ON old.order_id IS NOT DISTINCT FROM incoming.order_id
    WHERE old._extracted_at IS NULL OR incoming._extracted_at > old._extracted_at
)
SELECT *, 'kept' AS action FROM stored_orders AS old
WHERE NOT EXISTS (FROM updates WHERE updates.order_id IS NOT DISTINCT FROM old.order_id)
UNION ALL BY NAME
SELECT *, 'updated' AS action FROM updates
UNION ALL BY NAME
SELECT *, 'inserted' AS action FROM newest_staged AS incoming
WHERE NOT EXISTS (FROM stored_orders AS old WHERE old.order_id IS NOT DISTINCT FROM incoming.order_id)
