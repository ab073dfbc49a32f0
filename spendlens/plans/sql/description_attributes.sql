-- chr(1) masks the UNIDAD of the optical drive, chr(2) cuts between fields, ~ stands for white space.
WITH masked AS (
    SELECT order_id,
        regexp_replace(upper(product_description), 'UNIDAD([\s\v\x85\pZ]+OPTICA)', chr(1) || '\1', 'g') AS sheet
    FROM stored_orders
), pieces AS (
    SELECT order_id, unnest(string_split(regexp_replace(
        regexp_replace(sheet, '[\s\v\x85\pZ]UNIDAD', chr(2) || ':UNIDAD', 'g'),
        replace('(?:^|[~])(?:(PROCESADOR|RAM|ALMACENAMIENTO|PANTALLA|LAN|WLAN|BLUETOOTH|USB|VGA|HDMI|SIST\. OPER'
            || '|BATERIA|PESO|\x01 OPTICA|CAMARA WEB|TECLADO|MOUSE|SUITE OFIMATICA|G\. F|SIST\. MANEJO RAEE)'
            || '|(SUITE OFIMATICA)[~]+PRE-INSTALADA)[~]*:', '~', '\s\v\x85\pZ'),
        chr(2) || '\1\2:', 'g'), chr(2))[2:]) AS piece
    FROM masked
), fields AS (
    SELECT DISTINCT order_id, replace(split_part(piece, ':', 1), chr(1), 'UNIDAD') AS label,
        replace(regexp_replace(piece, '^[^:]*:[\s\v\x85\pZ]*|[\s\v\x85\pZ]+$', '', 'g'), chr(1), 'UNIDAD') AS value
    FROM pieces
)
SELECT label, value, count(*) AS order_count FROM fields WHERE label <> '' AND value <> '' GROUP BY 1, 2
