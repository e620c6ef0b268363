-- uses: clean_lines, weekly_calendar
SELECT
    sku, store_id, date,
    count(*) AS units,
    count(DISTINCT l.promo_cat) AS categories,
    min(l.promo_cat) AS promo_cat,
    first(l.promo_cat ORDER BY discount DESC NULLS LAST, l.promo_cat)
        FILTER (WHERE l.promo_cat IS NOT NULL) AS deepest_cat
FROM clean_lines l
JOIN weekly_calendar USING (week_index)
GROUP BY sku, store_id, date
HAVING categories > 1
