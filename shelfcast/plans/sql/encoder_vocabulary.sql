-- uses: train_inference_split, split_categories
WITH slots AS (
    SELECT block, source_column, category, count(*) AS nonzero_rows
    FROM split_categories
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY block, source_column, category
    UNION ALL
    SELECT 6, '_discount_rate', NULL, count(*)
    FROM train_inference_split
    WHERE split = 'train' AND _discount_rate <> 0
    UNION ALL
    SELECT 7, '_promoted_sku_subclass', NULL, count(*)
    FROM train_inference_split
    WHERE split = 'train' AND _promoted_sku_subclass <> 0
)
SELECT
    (row_number() OVER (ORDER BY block, category) - 1)::INT AS slot,
    source_column,
    category,
    concat_ws('_', source_column, category) AS feature_name,
    nonzero_rows
FROM slots
