-- uses: gap_fill
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sku, store_id ORDER BY date) AS place FROM gap_fill
),
selling AS (
    SELECT *, place - lag(place, 1, 0) OVER (PARTITION BY sku, store_id ORDER BY date) AS gap
    FROM numbered
    WHERE units > 0
)
SELECT
    sku, store_id,
    count(*) AS selling_weeks,
    list_reduce(list(units::DOUBLE ORDER BY date), lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS demand_size,
    list_reduce(list(gap::DOUBLE ORDER BY date), lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS demand_interval,
    demand_size / demand_interval AS forecast
FROM selling
GROUP BY sku, store_id
