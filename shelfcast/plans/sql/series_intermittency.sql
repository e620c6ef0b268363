-- uses: gap_fill
WITH sums AS (
    SELECT
        sku, store_id,
        count(*) AS week_count,
        count(*) FILTER (WHERE units > 0) AS selling_weeks,
        sum(units) AS total,
        selling_weeks * sum(units * units) - total * total AS spread,
        100 * week_count >= 132 * selling_weeks AS rare,
        100 * spread >= 49 * total * total AS uneven
    FROM gap_fill
    GROUP BY sku, store_id
)
SELECT
    sku, store_id, week_count, selling_weeks,
    total::BIGINT AS total_units,
    week_count / selling_weeks AS mean_interval,
    spread / (total * total) AS size_cv2,
    CASE
        WHEN rare AND uneven THEN 'lumpy'
        WHEN rare THEN 'intermittent'
        WHEN uneven THEN 'erratic'
        ELSE 'smooth'
    END AS demand_pattern
FROM sums
WHERE selling_weeks > 0
