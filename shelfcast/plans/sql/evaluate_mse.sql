-- uses: train_inference_split
WITH means AS (
    SELECT sku, store_id, avg(units) AS prediction
    FROM train_inference_split
    WHERE split = 'train'
    GROUP BY sku, store_id
)
SELECT count(*) AS inference_rows, avg(pow(units - coalesce(prediction, 0), 2)) AS mse
FROM train_inference_split
LEFT JOIN means USING (sku, store_id)
WHERE split = 'inference'
