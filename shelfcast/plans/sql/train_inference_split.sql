-- uses: feature_table
WITH kept AS (
    SELECT
        date, sku, subclass, store_id, region_id, _week_of_year, _promo_category,
        _discount_rate, _promoted_sku_subclass, units
    FROM feature_table
)
SELECT 'train' AS split, * FROM kept WHERE date BETWEEN DATE '2018-01-01' AND DATE '2020-01-01'
UNION ALL
SELECT 'inference', * FROM kept WHERE date BETWEEN DATE '2019-11-01' AND DATE '2020-12-21'
