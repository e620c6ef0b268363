-- uses: sales_panel
WITH weeks AS (
    SELECT *, max(date) OVER () AS latest
    FROM (SELECT DISTINCT subclass, region_id, sku, store_id, date, units FROM sales_panel)
),
members AS (
    SELECT
        subclass, region_id, sku, store_id,
        latest + 7 * horizon AS target,
        sum(CASE WHEN date = latest + 7 * horizon - 364 THEN units ELSE 0 END) AS year_before,
        sum(CASE WHEN date > latest - 364 THEN units ELSE 0 END) AS recent
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM weeks)
    GROUP BY subclass, region_id, sku, store_id, target
)
SELECT
    subclass, region_id, sku, store_id,
    target AS date,
    (sum(year_before) OVER market)::BIGINT AS group_forecast,
    coalesce(recent / nullif(sum(recent) OVER market, 0), 1 / count(*) OVER market) AS member_share,
    group_forecast * member_share AS forecast
FROM members
WINDOW market AS (PARTITION BY subclass, region_id, target)
