-- uses: train_inference_split
WITH moments AS (
    SELECT
        avg(a) AS mean_a, avg(b) AS mean_b, avg(y) AS mean_y,
        CASE WHEN min(a) < max(a) THEN var_pop(a) ELSE 0 END AS aa,
        CASE WHEN min(b) < max(b) THEN var_pop(b) ELSE 0 END AS bb,
        covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM (
        SELECT _discount_rate AS a, _promoted_sku_subclass AS b, units AS y
        FROM train_inference_split
        WHERE split = 'train'
    )
),
fit AS (
    SELECT
        CASE WHEN aa > 0 THEN ab / aa ELSE 0 END AS b_on_a,
        bb - b_on_a * ab AS unexplained,
        CASE WHEN bb > 0 AND unexplained > 1e-10 * bb THEN (yb - b_on_a * ay) / unexplained
            ELSE 0 END AS slope_b,
        CASE WHEN aa > 0 THEN (ay - slope_b * ab) / aa ELSE 0 END AS slope_a,
        mean_y - slope_a * mean_a - slope_b * mean_b AS intercept
    FROM moments
)
SELECT
    sku, subclass, store_id, region_id, date, units,
    (SELECT intercept FROM fit)
        + (SELECT slope_a FROM fit) * _discount_rate
        + (SELECT slope_b FROM fit) * _promoted_sku_subclass AS prediction
FROM train_inference_split
WHERE split = 'inference'
