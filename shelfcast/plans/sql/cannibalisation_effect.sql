-- uses: sales_panel
WITH shelved AS (
    SELECT DISTINCT sku, store_id, subclass, date, units, coalesce(discount > 0, false) AS promoted
    FROM sales_panel
    WHERE subclass IS NOT NULL
),
compared AS (
    SELECT
        *,
        count(*) FILTER (WHERE promoted) OVER (PARTITION BY store_id, subclass, date) AS rivals,
        avg(units) FILTER (WHERE NOT promoted) OVER (PARTITION BY sku, store_id, subclass) AS usual
    FROM shelved
)
SELECT
    subclass, rivals,
    count(*) AS row_count,
    sum(units)::BIGINT AS units,
    sum(usual) AS expected_units,
    sum(units) / nullif(sum(usual), 0) AS demand_ratio
FROM compared
WHERE NOT promoted
GROUP BY subclass, rivals
