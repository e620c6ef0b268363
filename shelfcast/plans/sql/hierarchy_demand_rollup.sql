-- uses: sales_panel
SELECT
    CASE 0
        WHEN grouping(dept) THEN 'dept'
        WHEN grouping(class) THEN 'class'
        WHEN grouping(subclass) THEN 'subclass'
        ELSE 'all'
    END AS product_level,
    coalesce(dept, class, subclass) AS product_id,
    CASE WHEN grouping(region_id) = 0 THEN 'region' ELSE 'all' END AS location_level,
    region_id,
    date,
    sum(units)::BIGINT AS units,
    sum(CASE WHEN discount > 0 THEN units ELSE 0 END)::BIGINT AS promoted_units,
    sum(units * coalesce(base_price, 0)) AS base_value
FROM sales_panel
GROUP BY date, GROUPING SETS ((), (dept), (class), (subclass)), ROLLUP (region_id)
