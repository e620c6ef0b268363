-- uses: gap_fill
WITH series AS (
    SELECT
        sku, store_id,
        list({'level': units::DOUBLE, 'sse': 0::DOUBLE} ORDER BY date) AS weeks,
        unnest([0.05, 0.1, 0.2, 0.3, 0.5])::DOUBLE AS alpha
    FROM gap_fill
    GROUP BY sku, store_id
),
fits AS (
    SELECT
        sku, store_id, alpha,
        list_reduce(weeks, lambda so_far, week: {
            'level': so_far.level + alpha * (week.level - so_far.level),
            'sse': so_far.sse + pow(week.level - so_far.level, 2)
        }) AS fit
    FROM series
),
contenders AS (
    SELECT *
    FROM fits
    QUALIFY fit.sse <= 1.000000001 * min(fit.sse) OVER (PARTITION BY sku, store_id)
)
SELECT sku, store_id, alpha, fit.sse AS sse, fit.level AS forecast
FROM contenders
QUALIFY alpha = min(alpha) OVER (PARTITION BY sku, store_id)
