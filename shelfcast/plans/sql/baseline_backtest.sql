-- uses: recent_means
WITH errors AS (
    SELECT
        origin.date AS origin_date,
        unnest(['last', 'mean_8', 'seasonal']) AS method,
        test.units - unnest([origin.units, origin.mean_8, test.year_before]) AS miss
    FROM recent_means origin
    JOIN recent_means test USING (sku, store_id)
    WHERE origin.weeks_back IN (13, 26, 39, 52)
        AND origin.weeks_back - test.weeks_back BETWEEN 1 AND 13
)
SELECT origin_date, method, count(*) AS test_rows, avg(miss * miss) AS mse, avg(abs(miss)) AS mae
FROM errors
GROUP BY origin_date, method
