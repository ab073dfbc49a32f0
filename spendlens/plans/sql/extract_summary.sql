WITH batches AS (
    SELECT _extracted_at, _source_file, count(*) AS record_count, count(DISTINCT entity_name) AS unique_entities,
        count(DISTINCT supplier_name) AS unique_suppliers, min(line_dates.published_date) AS first_published,
        max(line_dates.published_date) AS last_published,
        coalesce(sum(line_numbers.subtotal_pen), 0)::DECIMAL(28, 4) AS total_spend
    FROM export_lines JOIN line_dates USING (line_id) JOIN line_numbers USING (line_id) GROUP BY 1, 2
), statuses AS (
    SELECT _extracted_at, _source_file, order_status, count(*) AS status_count FROM export_lines GROUP BY ALL
)
SELECT * RENAME (_extracted_at AS extracted_at, _source_file AS source_file)
FROM (FROM statuses JOIN batches USING (_extracted_at, _source_file))
