-- uses: gap_fill, weekly_calendar
WITH counts AS (
    SELECT sku, store_id, date, min(on_hand) AS on_hand
    FROM weekly_stock
    JOIN weekly_calendar USING (week_index)
    GROUP BY sku, store_id, date
),
shelves AS (
    SELECT
        sku, store_id, date, units, on_hand,
        coalesce(units = 0 AND on_hand <= 0, false) AS out_of_stock,
        coalesce(units > 0 OR on_hand > 0, false) AS available
    FROM gap_fill
    LEFT JOIN counts USING (sku, store_id, date)
),
based AS (
    SELECT *, avg(CASE WHEN available THEN units END) OVER earlier AS base
    FROM shelves
    WINDOW earlier AS (
        PARTITION BY sku, store_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
factors AS (
    SELECT sku, date, (sum(units) + 10) / (sum(base) + 10) AS factor
    FROM based
    WHERE available AND base IS NOT NULL
    GROUP BY sku, date
)
SELECT
    sku, store_id, date, units, on_hand, out_of_stock,
    CASE WHEN out_of_stock AND base IS NOT NULL THEN base * coalesce(factor, 1) ELSE units END
        AS adjusted_units
FROM based
LEFT JOIN factors USING (sku, date)
