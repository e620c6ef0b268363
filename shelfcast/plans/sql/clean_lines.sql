-- NaN is found as text, because DuckDB can drop an isnan test on a Parquet column without nulls.
SELECT
    nullif(nullif(customer_id, ''), 'nan') AS customer_id,
    nullif(nullif(week_index, ''), 'nan') AS week_index,
    nullif(nullif(sku, ''), 'nan') AS sku,
    nullif(nullif(promo_cat, ''), 'nan') AS promo_cat,
    CASE WHEN discount::VARCHAR NOT LIKE '%nan' THEN discount END AS discount,
    nullif(nullif(store_id, ''), 'nan') AS store_id
FROM transaction_lines
