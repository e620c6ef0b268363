-- uses: gap_fill
WITH placed AS (
    SELECT
        *,
        count(*) FILTER (WHERE units > 0) OVER (series ORDER BY date) AS sales_so_far,
        min(date) FILTER (WHERE units > 0) OVER series AS first_sale,
        max(date) FILTER (WHERE units > 0) OVER series AS last_sale
    FROM gap_fill
    WINDOW series AS (PARTITION BY sku, store_id)
),
alive AS (
    SELECT *, avg(units) OVER (PARTITION BY sku, store_id) AS usual
    FROM placed
    WHERE date BETWEEN first_sale AND last_sale
)
SELECT
    sku, store_id,
    min(date) AS start_date,
    max(date) AS end_date,
    count(*) AS week_count,
    count(*) * max(usual) AS expected_units
FROM alive
WHERE units = 0
GROUP BY sku, store_id, sales_so_far
HAVING count(*) >= 8
