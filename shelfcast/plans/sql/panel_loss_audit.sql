-- uses: clean_lines, weekly_calendar, gap_fill, conform_stores, conform_products, feature_table
SELECT
    CASE
        WHEN date IS NULL THEN 'unknown_week'
        WHEN sku IS NULL OR store_id IS NULL THEN 'missing_key'
        WHEN date NOT IN (SELECT date FROM gap_fill) THEN 'off_grid'
        WHEN store_id NOT IN (SELECT store_id FROM conform_stores) THEN 'unknown_store'
        WHEN sku NOT IN (SELECT sku FROM conform_products) THEN 'unknown_sku'
        WHEN sku NOT IN (SELECT sku FROM feature_table) THEN 'no_promoted_subclass'
        ELSE 'kept'
    END AS outcome,
    count(*) AS units,
    count(DISTINCT sku) AS sku_count,
    count(DISTINCT store_id) AS store_count,
    count(*) / (SELECT count(*) FROM clean_lines) AS unit_share
FROM clean_lines
LEFT JOIN weekly_calendar USING (week_index)
GROUP BY outcome
