-- uses: train_inference_split, encoder_vocabulary
WITH located AS (
    SELECT
        r.*,
        (SELECT count(*) FROM encoder_vocabulary)::INT AS width,
        [a.slot, b.slot, c.slot, d.slot, e.slot, f.slot] AS hot
    FROM train_inference_split r
    LEFT JOIN encoder_vocabulary a ON a.source_column = 'sku' AND a.category = sku
    LEFT JOIN encoder_vocabulary b ON b.source_column = 'subclass' AND b.category = subclass
    LEFT JOIN encoder_vocabulary c ON c.source_column = 'store_id' AND c.category = store_id
    LEFT JOIN encoder_vocabulary d ON d.source_column = 'region_id' AND d.category = region_id
    LEFT JOIN encoder_vocabulary e
        ON e.source_column = '_week_of_year' AND e.category = _week_of_year
    LEFT JOIN encoder_vocabulary f
        ON f.source_column = '_promo_category' AND f.category = _promo_category
)
SELECT
    split, sku, store_id, date, units, width,
    concat_ws(
        ',', hot[1], hot[2], hot[3], hot[4], hot[5], hot[6],
        CASE WHEN _discount_rate <> 0 THEN width - 2 END,
        CASE WHEN _promoted_sku_subclass <> 0 THEN width - 1 END
    ) AS active_slots,
    list_count(hot) + _discount_rate + _promoted_sku_subclass AS value_sum
FROM located
