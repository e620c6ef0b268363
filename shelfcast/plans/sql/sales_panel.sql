-- uses: gap_fill, conform_stores, conform_products
SELECT gap_fill.*, region_id, subclass, class, dept, base_price
FROM gap_fill
JOIN conform_stores USING (store_id)
JOIN conform_products USING (sku)
