-- uses: seasonal_naive_forecast, feed_demand
WITH compared AS (
    SELECT date, coalesce(units, 0) AS actual, forecast - actual AS miss
    FROM seasonal_naive_forecast
    LEFT JOIN feed_demand USING (sku, store_id, date)
    WHERE date <= (SELECT max(date) FROM feed_demand)
)
SELECT
    date,
    count(*) AS series_count,
    sum(actual)::BIGINT AS actual_units,
    avg(miss * miss) AS mse,
    sum(miss) / nullif(sum(actual), 0) AS bias,
    sum(abs(miss)) / nullif(sum(actual), 0) AS wape
FROM compared
GROUP BY date
