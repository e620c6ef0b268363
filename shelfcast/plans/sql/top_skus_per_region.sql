-- uses: sales_panel
WITH totals AS (
    SELECT region_id, year(date)::INT AS sales_year, sku, sum(units)::BIGINT AS units
    FROM sales_panel
    WHERE region_id IS NOT NULL
    GROUP BY region_id, sales_year, sku
)
SELECT
    region_id,
    sales_year,
    (row_number() OVER (PARTITION BY region_id, sales_year ORDER BY units DESC, sku))::INT
        AS sku_rank,
    sku,
    units,
    units / sum(units) OVER (PARTITION BY region_id, sales_year) AS unit_share
FROM totals
WHERE units > 0
QUALIFY sku_rank <= 10
