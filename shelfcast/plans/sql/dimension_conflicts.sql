-- uses: clean_lines, conform_stores, conform_products, conform_customers
WITH listed AS (
    SELECT 'store' AS dimension, store_id AS member_id FROM conform_stores
    UNION ALL
    SELECT 'product', sku FROM conform_products
    UNION ALL
    SELECT 'customer', customer_id FROM (SELECT DISTINCT * FROM conform_customers)
),
sold AS (
    SELECT dimension, member_id, count(*) AS lines
    FROM (
        SELECT
            unnest(['store', 'product', 'customer']) AS dimension,
            unnest([store_id, sku, customer_id]) AS member_id
        FROM clean_lines
    )
    GROUP BY dimension, member_id
)
SELECT dimension, member_id, count(*) AS versions, coalesce(max(lines), 0) AS affected_lines
FROM listed
LEFT JOIN sold USING (dimension, member_id)
GROUP BY dimension, member_id
HAVING count(*) > 1
