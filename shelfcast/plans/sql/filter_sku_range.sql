-- uses: feature_table
SELECT *
FROM feature_table
WHERE regexp_full_match(sku, ' *[+-]?[0-9]+ *') AND try_cast(trim(sku) AS BIGINT) < 400
