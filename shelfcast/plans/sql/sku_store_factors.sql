-- uses: gap_fill
WITH RECURSIVE fitted AS (
    SELECT
        0 AS iteration, sku, store_id, avg(units) AS rate,
        0::DOUBLE AS speed, 1::DOUBLE AS strength
    FROM gap_fill
    GROUP BY sku, store_id
    UNION ALL
    SELECT
        iteration + 1, sku, store_id, rate, new_speed,
        coalesce(
            sum(rate) OVER (PARTITION BY store_id)
                / nullif(sum(new_speed) OVER (PARTITION BY store_id), 0),
            0
        )
    FROM (
        SELECT
            *,
            coalesce(
                sum(rate) OVER (PARTITION BY sku)
                    / nullif(sum(strength) OVER (PARTITION BY sku), 0),
                0
            ) AS new_speed
        FROM fitted
        WHERE iteration < 10
    )
)
SELECT 'sku' AS kind, sku AS member_id, count(*) AS series_count, max(speed) AS factor
FROM fitted
WHERE iteration = 10
GROUP BY sku
UNION ALL
SELECT 'store', store_id, count(*), max(strength)
FROM fitted
WHERE iteration = 10
GROUP BY store_id
