-- uses: gap_fill
SELECT
    sku, store_id, date, units, discount,
    CASE WHEN discount IS NULL THEN 0 WHEN discount < 1 THEN ln(1 - discount) END
        AS _log_discount_rate
FROM gap_fill
