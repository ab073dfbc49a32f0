SELECT _extracted_at AS extracted_at, _source_file AS source_file, count(*) AS total_records,
    count_if(COLUMNS('^flag_'))::BIGINT, 0::BIGINT AS igv_flag
FROM staged GROUP BY 1, 2
