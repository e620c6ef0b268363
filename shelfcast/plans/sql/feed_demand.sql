-- uses: distinct_feed, weekly_calendar
SELECT
    sku, store_id, date,
    count(*) AS units, min(promo_cat) AS promo_cat, max(discount) AS discount
FROM distinct_feed
JOIN weekly_calendar USING (week_index)
GROUP BY sku, store_id, date
