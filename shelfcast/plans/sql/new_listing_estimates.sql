-- uses: feed_demand, gap_fill, sku_store_factors
WITH pairs AS (
    SELECT sku, store_id, min(date) AS first_sale_date
    FROM feed_demand
    ANTI JOIN gap_fill USING (sku, store_id)
    WHERE sku IS NOT NULL AND store_id IS NOT NULL
    GROUP BY sku, store_id
)
SELECT pairs.*, speed.factor * strength.factor AS weekly_units
FROM pairs
LEFT JOIN sku_store_factors speed ON speed.kind = 'sku' AND speed.member_id = sku
LEFT JOIN sku_store_factors strength ON strength.kind = 'store' AND strength.member_id = store_id
