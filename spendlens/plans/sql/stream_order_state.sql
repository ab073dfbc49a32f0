WITH seen AS (
    SELECT order_id, count(*) AS sightings, min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen,
        bool_or(is_cancelled) AS ever_cancelled
    FROM staged GROUP BY 1
)
SELECT order_id, sightings, first_seen, last_seen, order_status, subtotal_pen, ever_cancelled
FROM seen JOIN newest_staged USING (order_id)
