SELECT 'Data Quality - Missing Product References' AS job_name,
       TIMESTAMP '2025-07-01 06:00:00' AS start_time,
       TIMESTAMP '2025-07-01 06:00:00' AS end_time,
       'Warning' AS status,
       CAST(COUNT(*) AS BIGINT) AS rows_affected
FROM staging_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM staging_products)
