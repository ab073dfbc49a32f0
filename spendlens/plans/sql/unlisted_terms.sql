-- A description is cut at its colons; each piece but the first and last ends in a label. ~ stands for white space.
WITH pieces AS (
    SELECT line_id, _extracted_at, unnest(string_split(product_description, ':')[2:-2]) AS piece FROM computing_lines
), terms AS (
    SELECT line_id, _extracted_at, 'category' AS kind, category AS term FROM judged_lines WHERE NOT is_computer
    UNION
    SELECT line_id, _extracted_at, 'processor_brand',
        regexp_extract(spec_processor, replace('^(?:\pN+[~]*X[~]*)?([^~]*)', '~', '\s\v\x85\pZ'), 1)
    FROM computing_lines WHERE spec_processor_brand IS NULL
    UNION
    SELECT line_id, _extracted_at, 'label', regexp_extract(piece, replace('([^~]+)[~]*$', '~', '\s\v\x85\pZ'), 1)
    FROM pieces WHERE NOT regexp_matches(piece, replace(
        '[~](PROCESADOR|RAM|ALMACENAMIENTO|PANTALLA|LAN|WLAN|BLUETOOTH|USB|VGA|HDMI|SIST\. OPER|BATERIA|PESO'
        || '|UNIDAD OPTICA|CAMARA WEB|TECLADO|MOUSE|SUITE OFIMATICA([~]+PRE-INSTALADA)?|G\. F|SIST\. MANEJO RAEE)[~]*$',
        '~', '\s\v\x85\pZ'))
)
SELECT kind, term, count(*) AS line_count, min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen,
    min(line_id) AS example_line_id
FROM terms WHERE term <> '' GROUP BY ALL
