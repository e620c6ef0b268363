-- uses: custom_feature_holiday
WITH weeks AS (
    SELECT sku, date, sum(units) AS sold, max(_holiday_days) > 0 AS is_holiday
    FROM custom_feature_holiday
    GROUP BY sku, date
),
lives AS (
    SELECT sku, min(date) AS first_sale, max(date) AS last_sale
    FROM weeks
    WHERE sold > 0
    GROUP BY sku
)
SELECT
    sku,
    count(*) FILTER (WHERE is_holiday) AS holiday_weeks,
    avg(sold) FILTER (WHERE is_holiday) AS holiday_units,
    avg(sold) FILTER (WHERE NOT is_holiday) AS ordinary_units,
    holiday_units / nullif(ordinary_units, 0) AS uplift
FROM weeks
JOIN lives USING (sku)
WHERE date BETWEEN first_sale AND last_sale
GROUP BY sku
HAVING holiday_weeks > 0
