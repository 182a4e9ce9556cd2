SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS row_count
FROM staging_sales
GROUP BY transaction_id
HAVING COUNT(*) > 1 OR transaction_id IS NULL
