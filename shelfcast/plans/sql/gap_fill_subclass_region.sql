-- uses: weekly_demand, conform_stores, conform_products
WITH sold AS (
    SELECT subclass, region_id, date, sum(units)::BIGINT AS units, max(discount) AS discount
    FROM weekly_demand
    JOIN (SELECT DISTINCT sku, subclass FROM conform_products) USING (sku)
    JOIN conform_stores USING (store_id)
    WHERE subclass IS NOT NULL AND region_id IS NOT NULL
    GROUP BY subclass, region_id, date
),
grid AS (
    SELECT
        subclass, region_id,
        unnest((SELECT generate_series(min(date), max(date), INTERVAL 7 DAY) FROM sold))::DATE
            AS date
    FROM (SELECT DISTINCT subclass, region_id FROM sold)
)
SELECT subclass, region_id, date, coalesce(units, 0) AS units, discount
FROM grid
LEFT JOIN sold USING (subclass, region_id, date)
