-- uses: split_categories
WITH trained AS (
    SELECT source_column, category, max(units) AS most_units
    FROM split_categories
    WHERE split = 'train'
    GROUP BY source_column, category
)
SELECT
    source_column,
    category,
    CASE WHEN most_units IS NULL THEN 'absent' ELSE 'only_zeros' END AS status,
    count(*) AS inference_rows,
    sum(units)::BIGINT AS inference_units,
    min(date) FILTER (WHERE units > 0) AS first_sale_date
FROM split_categories
LEFT JOIN trained USING (source_column, category)
WHERE split = 'inference' AND category IS NOT NULL AND coalesce(most_units, 0) = 0
GROUP BY source_column, category, status
