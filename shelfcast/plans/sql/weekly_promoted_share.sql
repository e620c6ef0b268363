-- uses: sales_panel
SELECT
    region_id, subclass, date,
    count(DISTINCT sku) AS sku_count,
    count(DISTINCT sku) FILTER (WHERE discount > 0) AS promoted_skus,
    promoted_skus / sku_count AS promoted_share
FROM sales_panel
WHERE region_id IS NOT NULL AND subclass IS NOT NULL
GROUP BY region_id, subclass, date
