SELECT table_id, row_number() OVER (ORDER BY table_name, table_id) AS name_order,
       table_catalog, table_schema, table_name,
       round(10000 * COLUMNS('(.*)_bytes')::HUGEINT // 1073741824 * 0.0001, 3)::DOUBLE AS '\1_gb'
FROM table_storage
WHERE table_schema = 'RAW' AND regexp_matches(table_name, '(?s)^RAW.CLAIMS')
