-- uses: shard_fields
SELECT
    shard_name,
    CASE
        WHEN NOT rightly_named THEN 'wrong_name'
        WHEN blank THEN 'blank'
        WHEN fields[1] = 'customer_id' THEN 'header'
        WHEN len(fields) <> 6 THEN 'field_count'
        WHEN fields[2] IS NULL OR fields[3] IS NULL OR fields[6] IS NULL THEN 'missing_key'
        WHEN fields[5] IS NOT NULL AND NOT coalesce(discount BETWEEN 0 AND 1, false)
            THEN 'bad_discount'
        ELSE 'valid'
    END AS verdict,
    count(*) AS line_count,
    min(line_no) AS first_line_no
FROM shard_fields
GROUP BY shard_name, verdict
