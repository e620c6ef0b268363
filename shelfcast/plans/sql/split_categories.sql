-- uses: train_inference_split
-- One row per row of the split and categorical predictor.
SELECT
    split, date, units,
    unnest(range(6)) AS block,
    unnest(['sku', 'subclass', 'store_id', 'region_id', '_week_of_year', '_promo_category'])
        AS source_column,
    unnest([sku, subclass, store_id, region_id, _week_of_year, _promo_category]) AS category
FROM train_inference_split
