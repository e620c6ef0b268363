-- uses: weekly_demand
WITH grid AS (
    SELECT
        sku, store_id,
        unnest(generate_series(min(date), max(date), INTERVAL 7 DAY))::DATE AS date
    FROM weekly_demand
    WHERE sku IS NOT NULL AND store_id IS NOT NULL
    GROUP BY sku, store_id
)
SELECT sku, store_id, date, coalesce(units, 0) AS units, promo_cat, discount
FROM grid
LEFT JOIN weekly_demand USING (sku, store_id, date)
