-- uses: weekly_demand
WITH bases AS (
    SELECT sku, store_id, avg(units) AS base
    FROM weekly_demand
    WHERE coalesce(discount, 0) <= 0
    GROUP BY sku, store_id
)
SELECT
    sku, promo_cat,
    count(*) AS promoted_weeks,
    sum(units)::BIGINT AS promoted_units,
    sum(base) AS base_units,
    sum(units) / sum(base) AS uplift
FROM weekly_demand
JOIN bases USING (sku, store_id)
WHERE discount > 0
GROUP BY sku, promo_cat
