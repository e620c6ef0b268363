-- The fields of every delivered line, with empty and "nan" ones as null.
SELECT
    shard_name,
    line_no,
    shard_name GLOB 'transactions_*.csv' AS rightly_named,
    coalesce(trim(line_text, ' '), '') = '' AS blank,
    list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(nullif(regexp_replace(field, '^"([^"]*)"$', '\1'), ''), 'nan')
    ) AS fields,
    CASE
        WHEN regexp_full_match(fields[5], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN try_cast(fields[5] AS DOUBLE)
    END AS discount
FROM transaction_shards
