-- uses: sales_panel
WITH promoted AS (
    SELECT subclass, count(DISTINCT sku) AS skus
    FROM sales_panel
    WHERE discount > 0 AND date <= DATE '2020-01-01'
    GROUP BY subclass
)
SELECT sku, store_id, date, subclass, units, coalesce(skus, 0) AS _promoted_sku_subclass
FROM sales_panel
LEFT JOIN promoted USING (subclass)
