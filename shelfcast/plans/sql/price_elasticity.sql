-- uses: weekly_demand
WITH usable AS MATERIALIZED (
    SELECT sku, store_id, units, coalesce(discount, 0) AS cut
    FROM weekly_demand
    WHERE sku IS NOT NULL AND store_id IS NOT NULL AND cut >= 0 AND cut < 1
),
centred AS (
    SELECT
        sku, store_id,
        ln(1 - cut) - avg(ln(1 - cut)) OVER series AS x,
        ln(units) - avg(ln(units)) OVER series AS y,
        min(cut) OVER series < max(cut) OVER series AS varied
    FROM usable
    WINDOW series AS (PARTITION BY sku, store_id)
)
SELECT
    sku,
    count(*) AS observations,
    count(DISTINCT store_id) AS store_count,
    CASE
        WHEN NOT bool_or(varied) THEN NULL
        WHEN abs(sum(x * y) / sum(x * x)) <= 1e-9 THEN 0
        ELSE sum(x * y) / sum(x * x)
    END AS elasticity
FROM centred
GROUP BY sku
