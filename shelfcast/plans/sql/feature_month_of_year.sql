-- uses: gap_fill
SELECT
    sku, store_id, date, units,
    month(date)::INT AS _month_of_year,
    least(weekofyear(date), 52)::VARCHAR AS _week_of_year
FROM gap_fill
