-- uses: stockout_adjusted_demand
WITH series AS (
    SELECT
        sku, store_id,
        latest + 7 AS order_date,
        avg(adjusted_units) AS weekly_forecast,
        max(CASE WHEN on_hand < 0 THEN 0 ELSE on_hand END) FILTER (date = latest) AS on_hand
    FROM (SELECT *, max(date) OVER () AS latest FROM stockout_adjusted_demand)
    WHERE date > latest - 91
    GROUP BY sku, store_id, latest
),
chances AS (
    SELECT
        *,
        sum(CASE WHEN mean = 0 THEN 1 ELSE exp(stock * ln(mean) - mean - lgamma(stock + 1)) END)
            OVER (PARTITION BY sku, store_id ORDER BY stock) AS enough
    FROM (
        SELECT
            *,
            2 * weekly_forecast AS mean,
            unnest(range((4 * weekly_forecast + 9)::BIGINT)) AS stock
        FROM series
    )
)
SELECT
    sku, store_id, order_date, weekly_forecast,
    min(stock) AS target_stock,
    on_hand,
    CASE WHEN target_stock < on_hand THEN 0 ELSE target_stock - on_hand END AS order_units
FROM chances
WHERE enough >= 0.95
GROUP BY sku, store_id, order_date, weekly_forecast, on_hand
