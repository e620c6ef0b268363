-- uses: sales_panel
WITH promoted AS (
    SELECT subclass, count(DISTINCT sku) AS skus
    FROM sales_panel
    WHERE discount > 0
    GROUP BY subclass
)
SELECT
    sales_panel.*,
    1 - coalesce(discount, 0) AS _discount_rate,
    skus AS _promoted_sku_subclass,
    least(weekofyear(date), 52)::VARCHAR AS _week_of_year,
    promo_cat AS _promo_category
FROM sales_panel
JOIN promoted USING (subclass)
