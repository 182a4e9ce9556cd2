SELECT job_name,
       CAST(year(as_of) AS INTEGER) AS year,
       CAST(month(as_of) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE status = 'Failed') AS BIGINT) AS failures,
       CAST(COUNT(*) FILTER (WHERE end_time > CAST(CAST(as_of AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR) AS BIGINT) AS late_runs,
       CAST(COALESCE(SUM(rows_affected) FILTER (WHERE status = 'Success'), 0) AS BIGINT) AS rows_written
FROM etl_audit
GROUP BY 1, 2, 3
