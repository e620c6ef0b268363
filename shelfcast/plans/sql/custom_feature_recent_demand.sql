-- uses: gap_fill
SELECT
    sku, store_id, date, units,
    lag(units, 1) OVER series AS _units_lag_1,
    lag(units, 52) OVER series AS _units_lag_52,
    (lag(units, 1) OVER series + lag(units, 2) OVER series
        + lag(units, 3) OVER series + lag(units, 4) OVER series) / 4 AS _units_mean_4
FROM gap_fill
WINDOW series AS (PARTITION BY sku, store_id ORDER BY date)
