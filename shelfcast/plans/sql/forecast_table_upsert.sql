-- uses: recent_means
WITH published AS (
    SELECT
        sku, store_id,
        r.date + unnest([7, 14, 21, 28]) AS date,
        r.date AS origin_date,
        mean_8 AS forecast
    FROM recent_means r
    WHERE weeks_back IN (0, 1, 2)
)
SELECT *
FROM published
QUALIFY origin_date = max(origin_date) OVER (PARTITION BY sku, store_id, date)
