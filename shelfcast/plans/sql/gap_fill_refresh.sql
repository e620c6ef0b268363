-- uses: gap_fill, merged_gap_fill
SELECT
    fresh.*,
    CASE WHEN stored.units IS NULL THEN 'insert' ELSE 'update' END AS change_type,
    stored.units AS previous_units
FROM (SELECT * FROM merged_gap_fill EXCEPT SELECT * FROM gap_fill) fresh
LEFT JOIN gap_fill stored USING (sku, store_id, date)
