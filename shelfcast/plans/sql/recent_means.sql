-- uses: gap_fill
-- Every series week with its distance from the latest week and the mean of up to eight weeks.
SELECT
    sku, store_id, date, units,
    ((SELECT max(date) FROM gap_fill) - date) // 7 AS weeks_back,
    avg(units) OVER (series ROWS 7 PRECEDING) AS mean_8,
    lag(units, 52, 0) OVER series AS year_before
FROM gap_fill
WINDOW series AS (PARTITION BY sku, store_id ORDER BY date)
