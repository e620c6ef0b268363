-- uses: sales_panel
WITH promoted AS (
    SELECT region_id, count(DISTINCT store_id) AS _promoted_store_id_region_id
    FROM sales_panel
    WHERE discount > 0
    GROUP BY region_id
)
SELECT sku, store_id, date, region_id, units, _promoted_store_id_region_id
FROM sales_panel
JOIN promoted USING (region_id)
