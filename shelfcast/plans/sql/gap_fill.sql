-- uses: weekly_demand
WITH series AS (
    SELECT DISTINCT sku, store_id FROM weekly_demand WHERE sku IS NOT NULL AND store_id IS NOT NULL
),
grid AS (
    SELECT
        sku, store_id,
        unnest(
            (SELECT generate_series(min(date), max(date), INTERVAL 7 DAY) FROM weekly_demand)
        )::DATE AS date
    FROM series
)
SELECT sku, store_id, date, coalesce(units, 0) AS units, promo_cat, discount
FROM grid
LEFT JOIN weekly_demand USING (sku, store_id, date)
