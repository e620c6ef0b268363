-- uses: gap_fill
SELECT (row_number() OVER (ORDER BY date, sku, store_id))::INT AS row_no, *
FROM gap_fill
QUALIFY row_no <= 5
