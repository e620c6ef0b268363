-- uses: gap_fill
WITH ahead AS (
    SELECT sku, store_id, latest + 7 * horizon AS date, horizon
    FROM (
        SELECT sku, store_id, max(date) AS latest, unnest(generate_series(1, 13))::INT AS horizon
        FROM gap_fill
        GROUP BY sku, store_id
    )
)
SELECT a.*, coalesce(g.units, 0) AS forecast
FROM ahead a
LEFT JOIN gap_fill g ON g.sku = a.sku AND g.store_id = a.store_id AND g.date = a.date - 364
