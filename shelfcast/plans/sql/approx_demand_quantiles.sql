-- uses: sales_panel
WITH ranked AS (
    SELECT
        subclass, region_id, units,
        100 * row_number() OVER (market ORDER BY units) AS place,
        count(*) OVER market AS row_count
    FROM sales_panel
    WINDOW market AS (PARTITION BY subclass, region_id)
)
SELECT
    subclass, region_id, row_count,
    max(units) AS max_units,
    min(units) FILTER (WHERE place >= 50 * row_count) AS p50,
    min(units) FILTER (WHERE place >= 90 * row_count) AS p90,
    min(units) FILTER (WHERE place >= 99 * row_count) AS p99
FROM ranked
GROUP BY subclass, region_id, row_count
