SELECT 'Data Quality - Invalid Values' AS job_name,
       TIMESTAMP '2025-07-01 06:00:00' AS start_time,
       TIMESTAMP '2025-07-01 06:00:00' AS end_time,
       CASE WHEN COUNT(*) > 0 THEN 'Failed' ELSE 'Success' END AS status,
       CAST(COUNT(*) AS BIGINT) AS rows_affected
FROM staging_sales
WHERE quantity <= 0 OR price <= 0
