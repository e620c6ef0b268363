SELECT DISTINCT
    prod_id AS sku,
    prod_subclass::VARCHAR AS subclass,
    prod_class::VARCHAR AS class,
    prod_dept::VARCHAR AS dept,
    CASE WHEN prod_base_price::VARCHAR NOT LIKE '%nan' THEN prod_base_price END AS base_price
FROM products
WHERE prod_id NOT IN ('', 'prod_id')
